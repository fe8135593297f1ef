"""Language identification: the automaton against substring search, and accuracy on held-out rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakehold.llm import languages, queries


def phrases(text, sample):
    """Longest matches one after the other, by substring search."""
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(3)
    for alphabet in (b"ab", b"abcdefg ", bytes(range(1, 250))):
        sample = bytes(rng.choices(alphabet, k=400))
        automaton = languages.Automaton(sample)
        texts = [bytes(rng.choices(alphabet + b"z", k=rng.randrange(60))) for _ in range(40)] + [sample[50:300]]
        got = languages.code_lengths(texts, [automaton])[:, 0] / automaton.bits
        assert np.allclose(got, [phrases(t, sample) for t in texts])


def test_long_texts_are_read_whole():
    sample = b"the cat sat on the mat "
    long = sample * 3000 + b"q" * 500
    bits = languages.code_lengths([b"", long, b"the"], [languages.Automaton(sample)])[:, 0]
    parts = sum(phrases(long[i : i + languages.BLOCK], sample) for i in range(0, len(long), languages.BLOCK))
    assert bits[0] == 0 and np.isclose(bits[1], parts * np.log2(len(sample)))


def test_held_out_documents_get_their_language(spark, tables_dir):
    documents = queries.table(spark, tables_dir, "documents")
    found = queries.document_languages(spark, tables_dir)
    assert found.count() == documents.count()
    judged = found.join(documents.where("lang is not null and n_chars > 20").select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = judged.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 20 and right >= 0.97 * n


def test_texts_without_letters_are_undetermined(spark):
    learned = spark.createDataFrame([(1, "the one and the other", "en"), (2, "der eine und der andere", "de"), (3, None, "fr"), (4, "12", "it"), (5, "no label", None)], "doc_id long, text string, lang string")
    samples = languages.learn(learned)
    assert set(samples) == {"en", "de"}
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 %", "c"), (4, "und der", "d"), (5, "AND THE", "e"), (5, "AND THE", "e")], "id long, text string, score string")
    got = languages.identify_languages(odd.withColumn("_found", F.lit(7)), samples).orderBy("id").collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "de", "en", "en"]
    assert all(0 <= r["score"] <= 1 and r["_found"] == 7 for r in got)
    assert {r["lang_pred"] for r in languages.identify_languages(odd, {}).collect()} == {"und"}
    assert languages.learn(learned.limit(0)) == {}
