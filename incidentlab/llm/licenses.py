"""License notices in documents, recognised by how well a template helps to compress them.

A block of text that repeats a license template shrinks to almost nothing
when the template serves as the compression dictionary, even if the block was
re-wrapped or lightly edited. The template with the largest saving wins; since
licenses of one family differ in a word or a number, the exact differences in
wording then confirm or refuse it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.llm.rows import map_rows
from incidentlab.sources.tables import read_table

#: All rights reserved, unless a license follows at once: then the sentence belongs to it.
RESERVED = "proprietary"
#: The sentence that both BSD licenses begin with does not tell which one applies.
BSD = "BSD-2-Clause OR BSD-3-Clause"
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met: ")
_BSD_TWO = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
            "list of conditions and the following disclaimer in the documentation and/or other materials provided with "
            "the distribution. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission.")
#: Grants, conditions and notices of common licenses by identifier, without their warranty disclaimers.
TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    (BSD, "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    (BSD, "All rights reserved. Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (RESERVED, "All rights reserved."),
    ("BSD-2-Clause", _BSD_START + _BSD_TWO),
    ("BSD-3-Clause", _BSD_START + _BSD_TWO + "3. " + _BSD_NAMES),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                  "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
                  "compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                "Software, and to permit third-parties to whom the Software is furnished to do so"),
]
#: What licenses are called in a sentence such as "Released under the MIT License".
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "0BSD": ["Zero-Clause BSD License"], "Zlib": ["zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Revised BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"], "BSL-1.0": ["Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"], "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: The GNU licenses: identifier, name and versions.
GNU = [("GPL", "GNU General Public License", ("2", "3")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
       ("AGPL", "GNU Affero General Public License", ("3",))]
#: Words that turn a notice into that of another license, or deny it.
TELLING = {"affero", "lesser", "library", "not", "never", "no", "nor", "isn't"}
#: Words that may be added to a short notice.
FILLING = {"the", "terms", "of", "and", "conditions", "a", "an", "software", "foundation's"}


def _gnu() -> tuple[dict[str, list[str]], list[tuple[str, str]]]:
    """Names and notices of every GNU license and version, alone and with later versions."""
    names, notices = {}, []
    for short, long, versions in GNU:
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            plain = [f"{title}{link}{version}" for title in (long, short, f"GNU {short}")
                     for link in (" version ", " v", " ")] + [f"{short}v{version}"]
            names[name] = plain
            names[f"{name}-or-later"] = [f"{title} {tail}" for title in plain for tail in ("or later", "or any later version")]
            for kind in ("program", "library"):
                start = (f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the "
                         f"{long} as published by the Free Software Foundation, ")
                notices += [(f"{name}-or-later", f"{start}either version {version} of the License, or (at your option) any "
                                                 "later version."), (name, f"{start}version {version} of the License.")]
    return names, notices


def _templates() -> list[tuple[str, str]]:
    gnu_names, notices = _gnu()
    names = NAMES | gnu_names
    stated = [(name, f"under {title}") for name, titles in names.items() for title in titles]
    codes = [(name, f"{start} {name}") for name in names for start in ("SPDX-License-Identifier:", "Licensed under")]
    return TEXTS + notices + stated + codes


#: License and wording of every notice that is tried.
TEMPLATES = _templates()
#: A line with one of these words may belong to a notice.
MARKS = r"(?i)licen[sc]e|copyright|rights reserved|permission|redistribut|warrant|creative commons|free software|public domain|unencumbered|\bA?L?GPL"
#: Lines without such a word that may lie inside a notice.
GAP = 4
#: Least share of equal words, and of its own packed size that the nearest template saves.
MIN_EQUAL, MIN_SAVED = 0.85, 0.2
#: Most words added inside a long notice, as a share of its own.
MAX_EXTRA = 0.25
_WORD = re.compile(r"[A-Za-z]+(?:[-'][A-Za-z]+)*|\d+(?:\.\d+)*")


def words_of(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


@cache
def _headings() -> dict[tuple[str, ...], list[str]]:
    """Lines that are nothing but a license's name, such as a title, with the notice they stand for."""
    lines = {}
    for name, text in TEMPLATES:
        if text.startswith("under "):
            notice = words_of(text)
            for line in (notice[1:], ["the", *notice[1:]], ["license", *notice[1:]], ["license", *words_of(name)]):
                lines.setdefault(tuple(line), notice)
    return lines


@cache
def _packers() -> list[tuple[str, list[str], zstandard.ZstdCompressor, int]]:
    """Name, words, compressor and packed size of each template."""
    packers = []
    for name, text in TEMPLATES:
        words = words_of(text)
        raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=6)
        packers.append((name, words, _packer(dict_data=raw), len(_packer().compress(" ".join(words).encode()))))
    return packers


def _packer(**options) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=6, write_content_size=False, write_dict_id=False, **options)


def blocks(text: str):
    """``(first line, marked lines, text)`` of runs of lines that may hold notices.

    The text goes on for up to ``GAP`` lines of the same paragraph, where the
    last words of a notice may stand.
    """
    lines = text.split("\n")
    marked = [i for i, line in enumerate(lines) if re.search(MARKS, line)]
    start = 0
    for at, line in enumerate(marked):
        if at + 1 == len(marked) or marked[at + 1] - line > GAP + 1:
            end = line + 1
            stop = marked[at + 1] if at + 1 < len(marked) else len(lines)
            while end < min(stop, line + 1 + GAP) and lines[end].strip():
                end += 1
            yield marked[start], line + 1 - marked[start], "\n".join(lines[marked[start]:end])
            start = at + 1


def _ranked(words: list[str], places: Iterable[int]) -> list[tuple[float, int]]:
    """Templates by the bytes they save, each with the share of its own packed size."""
    data = " ".join(words).encode()
    plain = len(_packer().compress(data))
    saved = sorted(((plain - len(_packers()[i][2].compress(data)), -i) for i in places), reverse=True)
    return [(size / _packers()[-i][3], -i) for size, i in saved]


def _compare(template: list[str], words: list[str]) -> tuple[int, int, int, list[str], list[str]]:
    """Where the wording begins and ends, its equal words, and those it lacks and has in excess.

    Words around the notice are not counted as excess.
    """
    at, place, _ = SequenceMatcher(None, template, words, autojunk=False).find_longest_match()
    low = max(0, place - at - _slack(template))
    near = words[low:place - at + len(template) + _slack(template)]
    steps = SequenceMatcher(None, template, near, autojunk=False).get_opcodes()
    same = [s for s in steps if s[0] == "equal"]
    if not same:
        return 0, 0, 0, template, []
    inner = [s for i, s in enumerate(steps)
             if s[0] != "equal" and not (s[0] == "insert" and i in (0, len(steps) - 1))]
    return (low + same[0][3], low + same[-1][4], sum(s[2] - s[1] for s in same),
            [w for s in inner for w in template[s[1]:s[2]]], [w for s in inner for w in near[s[3]:s[4]]])


def _slack(template: list[str]) -> int:
    """Words that may be added to a notice."""
    return max(8, len(template) // 2)


def _may_hold(template: list[str], words: list[str]) -> bool:
    return (Counter(template) & Counter(words)).total() >= MIN_EQUAL * len(template)


def _holds(template: list[str], before: list[str], equal: int, missing: list[str], extra: list[str]) -> bool:
    """Whether the wording that was found is that of the template."""
    if len(template) < 20:  # a short notice has no word to spare
        return not missing and FILLING.issuperset(extra) and TELLING.isdisjoint(before)
    return (equal >= MIN_EQUAL * len(template) and len(extra) <= MAX_EXTRA * len(template)
            and TELLING.isdisjoint(missing + extra) and not any(word[0].isdigit() and len(word) > 1 or word in "23"
                                                                for word in missing))


def _confirmed(words: list[str]) -> tuple | None:
    """First and last word, license, share saved, missing and extra words of the best notice.

    Templates are tried from the largest saving down; the first whose wording
    holds is the answer. A different version or name refuses a template, and so
    does a denial in front of a short one.
    """
    for saved, i in _ranked(words, range(len(TEMPLATES))) if words else ():
        name, template, *_ = _packers()[i]
        if not _may_hold(template, words):
            continue
        width = len(template) + _slack(template)
        for low in range(0, len(words), width):  # a notice lies whole in one of these stretches
            end = low + 2 * width
            while _may_hold(template, words[low:end]):
                first, last, equal, missing, extra = _compare(template, words[low:end])
                first, last = low + first, low + last
                if _holds(template, words[max(0, first - 3):first], equal, missing, extra):
                    return first, last, name, saved, missing, extra
                if last <= low:
                    break
                low = last
    return None


def recognise(words: list[str]) -> list[tuple[int, int, str | None, float, list[str], list[str]]]:
    """Every notice in the words of a block, in order: first and last word, license, and differences.

    After each match the search goes on before and behind it. Without any
    match there is one answer for the whole block: the license is null, and
    the differences are those of the template that saves most.
    """
    found, todo = [], [(0, len(words))]
    while todo:
        start, end = todo.pop()
        part = words[start:end]
        if not (match := _confirmed(part)):
            continue
        wording, at, done = part[match[0]:match[1]], 0, 0
        while at < len(part):  # the same wording may come again
            if part[at] == wording[0] and part[at:at + len(wording)] == wording:
                found.append((start + at, start + at + len(wording), *match[2:]))
                todo.append((start + done, start + at))
                at = done = at + len(wording)
            else:
                at += 1
        todo.append((start + done, end))
    if found:
        found.sort(key=lambda notice: notice[0])
        following = [*found[1:], (None, None, RESERVED)]
        return [notice for notice, after in zip(found, following)
                if not (notice[2] == RESERVED != after[2] and notice[1] == after[0])]
    saved, i = _ranked(words, range(len(TEMPLATES)))[0]
    differences = _compare(_packers()[i][1], words)[3:] if saved >= MIN_SAVED else ([], [])
    return [(0, len(words), None, saved, *differences)]


def _find(ids, texts):
    for doc, text in zip(ids, texts):
        for line, marked, block in blocks(text):
            lines = block.split("\n")
            per_line = [_headings().get(tuple(row), row) for row in map(words_of, lines)]
            ends = list(accumulate(map(len, per_line)))
            notices = recognise([word for row in per_line for word in row])
            # A notice has the lines up to the next one; the first also has those before it.
            starts = [0] + [bisect_right(ends, first) for first, *_ in notices[1:]]
            lasts = [bisect_left(ends, last) if name else 0 for _, last, name, *_ in notices]
            for notice, start, last, after in zip(notices, starts, lasts, [*starts[1:], marked]):
                yield doc, line + start, "\n".join(lines[start:max(after, last + 1)]), *notice[2:]


def license_notices(docs: DataFrame) -> DataFrame:
    """Possible license notices in ``doc_id, text``, a row for each notice or unknown block of lines.

    Returns ``doc_id, line`` (from 0), ``block, license`` (null: none of the
    templates), ``saved, missing, extra``. Texts without such a block, or
    null, have no row; repeated rows are reported each.
    """
    return map_rows(docs.where(F.col("text").rlike(MARKS)).select("doc_id", "text"), _find,
                    "doc_id bigint, line int, block string, license string, saved double, "
                    "missing array<string>, extra array<string>")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of all documents with the wording that differs from the template."""
    return license_notices(read_table(spark, base_dir, "documents"))
