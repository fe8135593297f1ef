"""The language of a text by cross-parsing entropy.

A text is cut into phrases, each the longest run of characters that also stands somewhere in the
labelled text of a language. The closer the language, the longer the phrases and the fewer of them:
their number times the bits that name a place in the labelled text is how long the text would be if
it were told by copying from that language. The shortest telling wins.

A suffix automaton of each language's labelled text knows all its substrings, so one step a byte
finds the longest matches. The steps are tabled and taken for many blocks of text at once; every
text is read whole, and a phrase ends at the latest with its block of ``BLOCK`` bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled text to learn from for each language, at most: its bytes and its rows.
SAMPLE_BYTES, SAMPLE_ROWS = 32_768, 50
BLOCK = 512
#: Blocks that are parsed side by side.
ABREAST = 1 << 15
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Bytes by what they tell apart: ASCII other than letters counts as one separator.
FOLDED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def folded(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(FOLDED)


class Automaton:
    """A suffix automaton with a step for every state and byte.

    A step is the place of the next state's row in ``steps``; it is negative (less one) if the byte
    begins a new phrase.
    """

    def __init__(self, text: bytes) -> None:
        longest, link, paths, last = [0], [-1], [{}], 0
        for b in text:
            new, state = len(paths), last
            longest.append(longest[last] + 1)
            link.append(0)
            paths.append({})
            while state != -1 and b not in paths[state]:
                paths[state][b] = new
                state = link[state]
            if state != -1:
                target = paths[state][b]
                if longest[target] == longest[state] + 1:
                    link[new] = target
                else:
                    copy = len(paths)
                    longest.append(longest[state] + 1)
                    link.append(link[target])
                    paths.append(dict(paths[target]))
                    link[target] = link[new] = copy
                    while state != -1 and paths[state].get(b) == target:
                        paths[state][b] = copy
                        state = link[state]
            last = new
        used = sorted(set(text))
        self.place = np.zeros(256, np.int32)  # bytes that never occur share column 0
        self.place[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        # Where no path leads on, a phrase ends and the next one starts with this byte.
        first = np.zeros(width, np.int32)
        first[[self.place[b] for b in paths[0]]] = [width * s for s in paths[0].values()]
        steps = np.tile(-first - 1, (len(paths), 1))
        for state, out in enumerate(paths):
            steps[state, [self.place[b] for b in out]] = [width * s for s in out.values()]
        steps[0] = -first - 1  # the very first byte starts a phrase, too
        self.steps = steps.ravel()
        self.bits = float(np.log2(max(len(text), 2)))

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases in every column of ``blocks``; zero bytes are no text."""
        at, count = np.zeros(blocks.shape[1], np.int32), np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            length = np.count_nonzero(row)  # blocks stand in falling order of length
            step = self.steps.take(at[:length] + self.place.take(row[:length]))
            new = step < 0
            count[:length] += new
            at[:length] = step ^ -new.astype(np.int32)  # -x - 1 where negative
        return count


def code_lengths(texts: list[bytes], automata: list[Automaton]) -> np.ndarray:
    """Bits that each text takes when copied from each language."""
    owner, pieces = [], []
    bits = np.zeros((len(texts), len(automata)))

    def flush() -> None:
        if not pieces:
            return
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")
        table = np.frombuffer(b"".join(pieces[i].ljust(BLOCK, b"\0") for i in order), np.uint8).reshape(-1, BLOCK)
        table = np.ascontiguousarray(table[:, : lengths.max()].T)
        of = np.asarray(owner)[order]
        for k, automaton in enumerate(automata):
            bits[:, k] += automaton.bits * np.bincount(of, automaton.phrases(table), len(texts))
        owner.clear()
        pieces.clear()

    for i, text in enumerate(texts):
        for start in range(0, len(text), BLOCK):
            owner.append(i)
            pieces.append(text[start : start + BLOCK])
            if len(pieces) == ABREAST:
                flush()
    flush()
    return bits


@lru_cache(2)
def _automata(samples: tuple[bytes, ...]) -> list[Automaton]:
    return [Automaton(s) for s in samples]


def identifier(samples: dict[str, bytes]) -> Callable[[pd.Series], pd.DataFrame]:
    """A function from texts to the language and its probability by the lengths of the tellings."""
    names = sorted(samples)

    def identify(texts: pd.Series) -> pd.DataFrame:
        known = texts.map(lambda t: bool(names) and t is not None and LETTER.search(t) is not None).to_numpy(bool)
        language, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            bits = code_lengths([folded(t) for t in texts[known]], _automata(tuple(samples[n] for n in names)))
            best = bits.argmin(1)
            language[known] = np.asarray(names, object)[best]
            score[known] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pd.DataFrame({"lang_pred": language, "score": score})

    return identify


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Labelled text of every language: its first rows by a hash of their keys, up to the bounds.

    Rows without a language or a letter are left out. The driver holds at most ``SAMPLE_BYTES`` for
    each language.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("rank"), F.length(text).alias("size")).where("lang is not null and size > 0")
    # Ordinary texts first, so that one very long text doesn't stand for a language.
    order = [F.col("size") > SAMPLE_BYTES // 8, "rank", "size"]
    few = rows.withColumn("part", F.spark_partition_id() % 256)
    for group in (("lang", "part"), ("lang",)):  # so that no task sees the first rows of all tasks
        few = few.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("n") <= SAMPLE_ROWS)
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("n")) - F.col("size")
    enough = few.withColumn("before", before).where(F.col("before") < SAMPLE_BYTES)
    cut = enough.select("lang", "n", F.substring("text", 1, SAMPLE_BYTES).alias("text"))
    samples: dict[str, bytes] = {}
    for r in cut.orderBy("lang", "n").collect():
        if LETTER.search(r["text"]):
            samples[r["lang"]] = (samples.get(r["lang"], b"") + folded(r["text"]) + b" ")[:SAMPLE_BYTES]
    return samples


def held_out(key: Column) -> Column:
    """Whether a row's language is kept from learning: a checksum of its key that 5 divides."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(documents: DataFrame, samples: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Texts that are null or have no letter get ``und`` and 0, as all texts do without samples; ties go
    to the first language by name. Input columns with these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    found = F.pandas_udf(identifier(samples), "lang_pred string, score double")(F.col(text))
    return documents.select(*kept, F.inline(F.array(found)))
