"""Fill-in-the-middle: cut texts at random places and reorder the parts, so that a model learns to fill gaps.

Cuts are made in code points but texts are stored as bytes. An index lists
only the characters of more than one byte, with the bytes they add; a binary
search in it turns a cut into a byte position, and a text without such
characters needs none. Only the positions leave Python: the texts are put
together by Spark's own functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUTS = "n long, first long, second long, first_byte long, second_byte long"


class WideCharacters:
    """Where a UTF-8 text has characters of more than one byte, to convert between code points and bytes."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        leads = np.flatnonzero(data >= 0xC0)
        kinds = data[leads]
        # Bytes that the characters up to and with each wide one have beyond one each.
        self.excess = np.cumsum(1 + (kinds >= 0xE0) + (kinds >= 0xF0), dtype=np.int64)
        self.bytes = leads
        self.points = leads - np.r_[0, self.excess[:-1]] if len(leads) else leads
        self.n_points = len(data) - (int(self.excess[-1]) if len(leads) else 0)

    def byte_at(self, point: int) -> int:
        """The byte at which the code point of this number starts (the text's length for the number after the last)."""
        before = int(np.searchsorted(self.points, point))
        return point + (int(self.excess[before - 1]) if before else 0)

    def point_at(self, byte: int) -> int:
        """The number of the code point that starts at this byte."""
        before = int(np.searchsorted(self.bytes, byte))
        return byte - (int(self.excess[before - 1]) if before else 0)


def _cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    """Each text's length and its two cuts in order, drawn from the numbers `one` and `two`, in code points and in bytes."""
    rows = np.zeros((len(texts), 5), np.int64)
    for i, (text, a, b) in enumerate(zip(texts, one, two, strict=True)):
        wide = WideCharacters(text)
        a, b = sorted((a % (wide.n_points + 1), b % (wide.n_points + 1)))
        rows[i] = wide.n_points, a, b, wide.byte_at(a), wide.byte_at(b)
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CUTS.split(", ")])


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Each document's id with `n`, `form`, `prefix_chars`, `middle_chars` and `output`.

    A text of `n` code points is cut at two random places, which may be equal
    or at its ends. `output` holds prefix, suffix and middle in this order
    (`form` psm), each after its marker, or suffix first (spm, for
    `suffix_first_percent` of the cut texts). `plain_percent` of the texts
    stay as they are (plain), and so do empty ones and those that hold a
    marker themselves; their `prefix_chars` and `middle_chars` are null.

    The choices follow from `seed` and the id alone, so reruns agree and rows
    with the same id are cut alike where their lengths agree. A null id counts
    as the text 'null', a null text as empty. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("null"))), 256)
    numbers = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), *numbers)
    cut = rows.select("*", F.pandas_udf(_cuts, CUTS).asNondeterministic()(F.col("text").cast("binary"), "h1", "h2").alias("cut")).select("id", "text", "h3", "h4", "cut.*")

    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(F.col("text"), F.lit(marker))
    plain = (F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    formed = cut.withColumn("form", form)

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    first, second = F.col("first_byte"), F.col("second_byte")
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), part(second, F.octet_length("text")))
    middle = F.concat(F.lit(MIDDLE), part(first, second))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    cut_only = F.col("form") != "plain"
    return formed.select(
        F.col("id").alias(id_column), "n", "form", F.when(cut_only, F.col("first")).alias("prefix_chars"),
        F.when(cut_only, F.col("second") - F.col("first")).alias("middle_chars"), output.alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` was given, rebuilt from its `output` and `form`."""

    def after(text: Column, marker: str) -> Column:
        return F.substring_index(text, marker, -1)

    def before(text: Column, marker: str) -> Column:
        return F.substring_index(text, marker, 1)

    middle = after(output, MIDDLE)
    psm = F.concat(before(after(output, PREFIX), SUFFIX), middle, before(after(output, SUFFIX), MIDDLE))
    spm = F.concat(before(after(output, PREFIX), MIDDLE), middle, before(after(output, SUFFIX), PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
