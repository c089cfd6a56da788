"""Token counts by a two-tier lookup: a broadcast table of frequent pre-tokens, then a cache in each worker.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each on its
own, so a text's count is the sum over its pre-tokens. Those that the
vocabulary itself holds are the frequent ones; their lengths travel to the
tasks in one small table, bounded by the vocabulary. The others are encoded
once per worker. No pre-token is ever shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level tokenizers of this family cut texts.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters whose class every Unicode version agrees on: texts with others are cut by the tokenizer itself.
PLAIN = r"[\t\n\r -~ -ɏΑ-Ρα-ωА-я‐-‧ぁ-ゖ一-龥가-힣]*+"
# Entries in a worker's cache before it starts anew, and the longest pre-token it holds.
CACHE_ENTRIES, CACHED_LENGTH = 500_000, 64


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of all vocabulary entries that are whole pre-tokens."""
    cut = regex.compile(PRE_TOKENS)
    words = (tokenizer.decoder.decode([t]) for t in tokenizer.get_vocab(with_added_tokens=False))
    words = sorted({w for w in words if w and "�" not in w and cut.fullmatch(w)})
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False), strict=True)}


def counter(definition: str, frequent: dict[str, int]) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, with its own cache."""
    tokenizer = Tokenizer.from_str(definition)
    cut, plain = regex.compile(PRE_TOKENS).findall, regex.compile(PLAIN).fullmatch
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cache: dict[str, int] = dict(frequent)

    def own_cut(text: str) -> list[str]:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(texts: list[str]) -> list[int]:
        nonlocal cache
        out = []
        for text in texts:
            if any(a in text for a in added):
                out.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
                continue
            pieces = cut(text) if plain(text) else own_cut(text)
            try:
                out.append(sum(map(cache.__getitem__, pieces)))
            except KeyError:
                missing = list(set(pieces).difference(cache))
                found = dict(zip(missing, (len(e.ids) for e in tokenizer.encode_batch(missing, add_special_tokens=False)), strict=True))
                out.append(sum(cache[p] if p in cache else found[p] for p in pieces))
                if len(cache) > len(frequent) + CACHE_ENTRIES:
                    cache = dict(frequent)
                cache.update((p, n) for p, n in found.items() if len(p) <= CACHED_LENGTH)
        return out

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_column: str = "doc_id") -> DataFrame:
    """Each document's id with `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens).

    `tokenizer_file` is a byte-level BPE definition for the tokenizers
    library, read where the job is started. Counts equal those of the library
    for the whole text, without added begin or end tokens; special strings
    inside a text count as the library reads them. Null and empty texts have
    no bytes and no tokens.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(Tokenizer.from_str(definition))))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = counter(*shared.value)
        for texts in batches:
            yield pd.Series(count([t or "" for t in texts]), dtype="int64")

    counted = docs.select(id_column, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.asNondeterministic()("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
