"""Licence detection: ordered signature rules over whole texts.

The text is normalised to lower-case words. Rules run only on texts that hold
their keyword; each gives the intervals it matches. Where two overlap in part the
one whose rule has priority stays, and then a detection that lies inside another
one goes. Everything is a column expression on the row itself, so a scan
needs no shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.llm.license_rules import Rule, license_rules
from lakehold.llm.text import ascii_lower, let, running, unused

#: Between words: every ASCII character but digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that name a licence family wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: A text without any of these roots can match no rule.
ROOTS = ("licen", "public domain", "publicdomain", "rights reserved", "bsd", "cc0", "creative", "attribution", "cecill", "mozilla", "eclipse", "wtfpl", "mariadb", "vimhelp", "joinup", "scripts sil", "cdla", "redistribution and use", "hereby granted", "implied warranty", "unencumbered", "terms and conditions for use", "fsf org", "spdx")

DETECTION = "struct<start:int,stop:int,priority:int,label:string,kind:string,score:double>"


def _rule_array(rules: list[Rule]) -> Column:
    # \G ties each match to the end of the last one, so that a text is read once and the gaps give positions.
    rows = [r._asdict() | {"pattern": rf"(?s)\G(.*?)(?<= )({r.pattern})(?= )"} for r in rules]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<priority:int,label:string,kind:string,keyword:string,pattern:string,score:double>>")


def _matches(text: Column, rule: Column) -> Column:
    """All intervals of ``text`` that ``rule`` matches, as detections."""
    gaps = F.regexp_extract_all(text, rule["pattern"], F.lit(1))
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(2))
    ends = running(F.zip_with(gaps, found, lambda gap, hit: F.length(gap) + F.length(hit)), lambda x, y: x + y)
    return F.zip_with(found, ends, lambda hit, end: F.struct(
        (end - F.length(hit)).alias("start"), end.alias("stop"), *[rule[c].alias(c) for c in ("priority", "label", "kind", "score")]))


def _settled(found: Column) -> Column:
    """The detections that stay of some that overlap: priority first, then containment.

    By priority, the longer first, each stays that doesn't cross the end of one that stays already. Then
    those go that lie inside another one.
    """
    ranked = F.array_sort(F.transform(found, lambda d: F.struct(d["priority"].alias("p"), (d["start"] - d["stop"]).alias("l"), d["start"].alias("s"), d.alias("d"))))
    inside = lambda a, b: (a["start"] >= b["start"]) & (a["stop"] <= b["stop"])
    crosses = lambda a, b: (a["start"] < b["stop"]) & (b["start"] < a["stop"]) & ~inside(a, b) & ~inside(b, a)
    add = lambda kept, x: F.when(F.exists(kept, lambda k: crosses(k, x["d"])), kept).otherwise(F.concat(kept, F.array(x["d"])))
    kept = F.aggregate(ranked, F.array().cast(f"array<{DETECTION}>"), add)
    same = lambda a, b: (a["start"] == b["start"]) & (a["stop"] == b["stop"])
    return let(kept, lambda k: F.filter(k, lambda d, i: ~F.exists(F.transform(k, lambda o, j: inside(d, o) & (~same(d, o) | (j < i))), lambda covered: covered)))


def _resolved(found: Column) -> Column:
    """All detections that stay, from left to right. Only those of one overlapping row are compared."""
    order = F.array_sort(F.transform(found, lambda d: F.struct(d["start"].alias("start"), d["stop"].alias("stop"), d["priority"].alias("priority"), d.alias("d"))))

    def rows(x: Column) -> Column:
        reach = running(F.transform(x, lambda d: d["stop"]), F.greatest)
        begins = F.zip_with(F.transform(x, lambda d, i: F.struct(d["start"].alias("start"), i.alias("i"))), F.concat(F.array(F.lit(-1)), reach), lambda d, before: F.when(d["start"] >= before, d["i"]))
        firsts = F.array_compact(begins)
        row = lambda at: lambda i, j: F.slice(x, i + 1, F.coalesce(F.get(at, j + 1), F.size(x)) - i)
        return let(firsts, lambda at: F.transform(at, row(at)))

    each = lambda row: F.array_sort(_settled(F.transform(row, lambda x: x["d"])))
    settled = let(order, lambda x: F.flatten(F.transform(rows(x), each)))
    return F.when(F.size(found) == 0, F.array().cast(f"array<{DETECTION}>")).otherwise(settled)


def scan_licenses(documents: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Find licence mentions in every whole text.

    Adds to ``documents``:

    - ``n_words``: its words (runs of letters, digits and non-ASCII characters);
    - ``n_base``, ``first_word``, ``last_word``: number of places where a phrase of ``PHRASES``
      stands, and the first words of the first and last of them (null without one);
    - ``base_labels``: the labels of these phrases, sorted and comma-joined;
    - ``detections``: the intervals that the rules found, by characters of the normalised text;
    - ``labels``: labels of phrases and detections, distinct, sorted and comma-joined;
    - ``score``: the score of the strongest detection, 0 without one.

    Null text counts as empty: no words, no labels, score 0. Repeated rows each get their result.
    Input columns with one of these names are replaced.
    """
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "detections", "labels", "score")
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in names]
    norm, cut, base = unused(documents, "words", "pieces", "base")
    phrases = "|".join(PHRASES)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(documents[text], F.lit("")), GAPS, " ")), F.lit(" "))
    df = documents.select(*kept, words.alias(norm))
    blanks = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    low = F.lower(F.col(norm))
    gate = F.lit(False)
    for root in ROOTS:
        gate = gate | F.contains(low, F.lit(root))
    df = df.select(*kept, F.when(F.col(norm) == "  ", 0).otherwise(blanks(F.col(norm)) - 1).cast("long").alias("n_words"),
                   F.when(gate, ascii_lower(F.col(norm))).alias(norm))
    # Cut before every phrase: the pieces' words give the positions.
    df = df.withColumn(cut, F.when(F.col(norm).rlike(f" (?:{phrases}) "), F.split(norm, f"(?<= )(?=(?:{phrases}) )")))
    found = F.flatten(F.transform(F.filter(_rule_array(license_rules() if rules is None else rules), lambda r: F.contains(F.col(norm), r["keyword"])), lambda r: _matches(F.col(norm), r)))
    df = df.withColumn("detections", F.when(F.col(norm).isNotNull(), let(found, _resolved)).otherwise(F.array().cast(f"array<{DETECTION}>")))
    named = F.array_compact(F.array(*[F.when(F.contains(F.col(norm), F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]))
    df = df.withColumn(base, F.array_sort(F.array_distinct(named)))
    return df.select(
        *kept,
        "n_words",
        F.when(F.col(cut).isNull(), 0).otherwise(F.size(cut) - 1).cast("long").alias("n_base"),
        (blanks(F.element_at(cut, 1)) - 1).cast("long").alias("first_word"),
        (F.col("n_words") - blanks(F.element_at(cut, -1))).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        "detections",
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, F.transform("detections", lambda d: d["label"])))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)).alias("score"),
    )
