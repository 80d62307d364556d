import random

from incidentlab.plans import backtests
from incidentlab.schema import MODEL_COLUMNS


def test_rare_values_count_like_frequent_ones(spark, monkeypatch):
    """Whether shares of values are broadcast or joined changes no answer."""
    rng = random.Random(4)
    text = {"country_txt": 5, "region_txt": 2, "city": 60, "attacktype1_txt": 3, "natlty1_txt": 5, "weaptype1_txt": 3,
            "gname": 90, "targtype1_txt": 4}
    rows = [(1990 + i % 6, *[f"{c} {int(rng.random() ** 2 * text[c])}" if c in text else rng.randint(0, 1)
                             for c in MODEL_COLUMNS]) for i in range(900)]
    export = spark.createDataFrame(rows, "iyear int, " + ", ".join(
        f"{c} {'string' if c in text else 'int'}" for c in MODEL_COLUMNS))
    found = []
    for cells in (backtests.FREQUENT_CELLS, 400, 0):
        monkeypatch.setattr(backtests, "FREQUENT_CELLS", cells)
        found.append(sorted(map(tuple, backtests.backtest(export).collect())))
    assert found[0] == found[1] == found[2]
    assert len(found[0]) == 15 and all(r[3] == 150 for r in found[0])
