"""``python -m incidentlab``: see :mod:`incidentlab.cli`."""

from incidentlab.cli import main

main()
