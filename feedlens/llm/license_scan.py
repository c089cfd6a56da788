"""Licence scans: match notices to templates by TF-IDF cosine; files without one inherit from the nearest folder.

Templates are full licence texts, the headers that licences ask for, usual
sentences and SPDX identifiers. A whole licence file is compared first, then a
file's leading comment, then every paragraph and every few lines that use a
word of licence texts; the first that is close enough to a template decides.
Word weights come from how many files hold each template word. A licence file
(LICENSE, COPYING, NOTICE and the like) speaks for its folder and all below
it, unless a nearer one or the file's own notice says otherwise.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, takewhile
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual notices by licence identifier.
SENTENCES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    ],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License"],
    "BSD-2-Clause": ["Use of this source code is governed by a BSD 2-Clause License", "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD 3-Clause License", "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    ],
    "MPL-2.0": [
        "This file is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "CC0-1.0": ["Licensed under CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal License"],
}
GNU = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"), "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
}
CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution", "CC-BY-SA-4.0": "Attribution-ShareAlike", "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives", "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike", "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}


def _templates() -> dict[str, list[str]]:
    found = {name: list(texts) for name, texts in SENTENCES.items()}
    for name, (title, version) in GNU.items():
        grant = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
        )
        rest = (
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {title} for more details. You should have received a copy of "
            f"the GNU {title} along with this program. If not, see <https://www.gnu.org/licenses/>."
        )
        short = name.split("-")[0]
        found[name] = [f"This work is licensed under the GNU {title}, version {version}", f"Licensed under the {short} license, version {version}", f"{short}v{version} license", grant, grant + rest]
        found[name] += [f"SPDX-License-Identifier: {name}-{kind}" for kind in ("only", "or-later")]
    for name, title in CREATIVE_COMMONS.items():
        short = name.removeprefix("CC-").removesuffix("-4.0")
        found[name] = [f"Licensed under CC {short} 4.0", f"Creative Commons {title} 4.0 International Public License", f"This work is licensed under a Creative Commons {title} 4.0 International License"]
    for file in sorted(Path(__file__).with_name("licences").glob("*.txt")):
        found.setdefault(file.stem, []).append(file.read_text(encoding="utf-8"))
    return {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in found.items()}


# Texts to compare with, by licence identifier.
TEMPLATES = _templates()
NOTICE = r"(?i)licen[sc]e|copyright|spdx"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.\-_].*)?$"
# Words, and numbers without zeros at their ends, so that 2.0 is 2.
_WORD = r"[a-z]+|[1-9][0-9]*(?:\.[1-9][0-9]*)*"
# Who holds the copyright says nothing about the licence.
_HOLDER = re.compile(r"(?im)^[^\w\n]*(?:(?:spdx-filecopyrighttext:|copyright|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©|<year>|\[year\])[^\n]*|all rights reserved[^\w\n]*)$")
_BLOCK_COMMENTS = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''", "{-": "-}"}
_LINE_COMMENTS = ("#", "//", "--", ";", "%", "*", "<?")
# A notice between other lines is looked for in up to so many lines at a time.
WRAPPED_LINES = 4


def _words(text: str) -> list[str]:
    return re.findall(_WORD, _HOLDER.sub("", text).lower())


def word_weights(files: DataFrame, templates: Mapping[str, Sequence[str]]) -> dict[str, float]:
    """Inverse document frequency over all files of each template word; under the empty key that of a word no file has."""
    words = sorted({w for texts in templates.values() for t in texts for w in _words(t)})
    present = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"({_WORD})")))
    held = dict(files.select(F.explode(F.filter(present, lambda w: w.isin(words))).alias("word")).groupBy("word").count().collect())
    total = files.count()
    return {w: math.log((1 + total) / (1 + held.get(w, 0))) + 1 for w in [*words, ""]}


def _in_comment(lines: Iterable[str]) -> Iterator[bool]:
    """For each line, whether it starts in a comment."""
    end = ""
    for line in lines:
        bare, inside = line.strip(), bool(end)
        if not inside:
            mark = next(filter(bare.startswith, _BLOCK_COMMENTS), "")
            end, bare, inside = _BLOCK_COMMENTS.get(mark, ""), bare[len(mark) :], bool(mark) or bare.startswith(_LINE_COMMENTS)
        yield inside
        if end and end in bare:
            end = ""


def passages(path: str, text: str) -> Iterator[list[str]]:
    """What may be a file's notice, the widest first: all of a licence file, the leading comment, paragraphs and lines."""
    if re.search(LICENCE_FILE, path.rsplit("/", 1)[-1]):
        yield [text]
    lines = text.split("\n")
    marked = list(zip(_in_comment(lines), lines, strict=True))
    leading = "\n".join(line for _, line in takewhile(lambda m: m[0] or not m[1].strip(), marked))
    if leading.strip():
        yield [leading]
    is_notice = re.compile(NOTICE).search
    paragraphs = ("\n".join(line for _, line in run) for _, run in groupby(marked, lambda m: (m[0], any(map(str.isalnum, m[1])))))
    at = (i for i, line in enumerate(lines) if is_notice(line))
    spans = {(a, b) for i in at for a in range(max(0, i - WRAPPED_LINES + 1), i + 1) for b in range(i + 1, min(a + WRAPPED_LINES, len(lines)) + 1)}
    yield [*filter(is_notice, paragraphs), *("\n".join(lines[a:b]) for a, b in sorted(spans))]


def notices(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """(path, licence, similarity) for each file with a notice: the template closest to its widest passage that is like one."""
    weights = word_weights(files, templates)
    names = [name for name, texts in templates.items() for _ in texts]
    row = {w: n for n, w in enumerate(weights)}
    known = np.zeros((len(weights), len(names)))
    for column, text in enumerate(t for texts in templates.values() for t in texts):
        for w, n in Counter(_words(text)).items():
            known[row[w], column] = n * weights[w]
    known /= np.maximum(np.sqrt((known**2).sum(axis=0)), 1e-9)

    def closest(text: str) -> tuple[float, str]:
        own = Counter(_words(text))
        values = np.array([n * weights.get(w, weights[""]) for w, n in own.items()])
        # Words of no template meet the empty word's row, which is zero.
        scores = values @ known[[row.get(w, row[""]) for w in own]] / math.sqrt(values @ values) if own else np.zeros(len(names))
        return max(zip(scores.round(9).tolist(), names, strict=True))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, text in zip(batch["path"], batch["text"], strict=True):
                best = (max(map(closest, group), default=(0.0, "")) for group in passages(path, text))
                rows += [(path, *b) for b in [next((b for b in best if b[0] >= least), None)] if b]
            yield pd.DataFrame(rows, columns=["path", "similarity", "licence"])

    matched = files.where(F.col("text").rlike(NOTICE)).select("path", "text").mapInPandas(match, "path string, similarity double, licence string")
    return matched.groupBy("path").agg(F.max(F.struct("similarity", "licence")).alias("best")).select("path", "best.licence", "best.similarity")


def file_licences(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """Every row of `files` (path, text) with its `licence`, `similarity`, and `declared_in`, the file or folder that says so.

    Paths are parted by "/". If a folder has several licence files, the
    clearest speaks. Files that nothing covers, null and empty texts without a
    licensed folder, and null paths get nulls. Repeated paths are kept and
    share what any of them says.
    """
    found = notices(files.where("path is not null"), templates, least)
    folder, name = F.regexp_replace("path", r"/?[^/]*$", ""), F.element_at(F.split("path", "/"), -1)
    folders = found.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.max(F.struct("similarity", "licence")).alias("said"))

    # Each folder that holds files, with all folders above it; the deepest with a licence wins.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    lines = files.where("path is not null").select(folder.alias("folder")).distinct().select("folder", F.inline(above))
    nearest = lines.join(folders, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "said")).alias("near"))

    rows = files.select("path", folder.alias("folder")).join(found, "path", "left").join(nearest, "folder", "left")
    own = F.col("licence").isNotNull()
    return rows.select(
        "path",
        F.coalesce("licence", "near.said.licence").alias("licence"),
        F.coalesce("similarity", "near.said.similarity").alias("similarity"),
        F.when(own, F.col("path")).otherwise(F.col("near.above")).alias("declared_in"),
    )
