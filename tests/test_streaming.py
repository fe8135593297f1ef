"""Incremental ingest and streaming classification across stops and restarts."""

import collections
import os

from lakehold.plans import loads
from lakehold.streaming import classify_and_route_stream, incremental_ingest

from tests.test_images import build, length_mod_10, listing

HEADER = "paymentnumber,t_dat,customer_id,article_id,price,sales_channel_id,received_at\n"


def drop(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(HEADER + "".join(lines))


def test_incremental_ingest_loads_each_file_once(spark, scratch):
    watched, target, ckpt = (os.path.join(scratch, d) for d in ("in", "table", "ckpt"))

    def run():
        incremental_ingest(spark, watched, target, ckpt, loads.TRANSACTIONS.schema, ("year", "month"),
                           prepare=loads.TRANSACTIONS.prepare, timeout_s=300)

    drop(watched, "drop-1.csv", ["1,2022-01-05,c,0100,1.5,1,2022-01-06T02:00:00Z\n",
                                 "1,2022-01-05,c,0100,1.5,1,2022-01-06T02:00:00Z\n"])
    run()
    drop(watched, "drop-2.csv", ["2,2022-02-01T10:00:00,c,0100,1.5,2,2022-02-02T02:00:00Z\n",
                                 "3,N/A,,0100,,,2022-02-02T02:00:00Z\n"])
    run()
    run()
    back = loads.read_loaded(spark, target, loads.TRANSACTIONS)
    assert collections.Counter((r.year, r.month) for r in back.collect()) == {(2022, 1): 2, (2022, 2): 1, (None, None): 1}


def test_streaming_classification_equals_one_batch_run(spark, scratch):
    files = {"010/0101.jpg": b"ab", "010/a.jpg": b"a", "top.jpg": b"abc", "zzz/0101.jpg": b"cd", "zzz/b.jpg": b"bb"}
    staged = build(os.path.join(scratch, "staged"), files)
    source, out = os.path.join(scratch, "in", "images"), os.path.join(scratch, "out")
    names = sorted(files)

    def arrive(batch):
        for rel in batch:
            dst = os.path.join(source, rel)
            os.makedirs(os.path.dirname(dst), exist_ok=True)
            os.rename(os.path.join(staged, rel), dst)

    def run():
        classify_and_route_stream(spark, source, out, os.path.join(scratch, "logs"), os.path.join(scratch, "ckpt"),
                                  length_mod_10, run_date="20230301", timeout_s=300)

    arrive(names[:3])
    run()
    assert "010/2/0101.jpg" in listing(out)
    arrive(names[3:])
    run()
    run()
    assert listing(out) == {"a.j/1/a.jpg": b"a", "top/3/top.jpg": b"abc", "b.j/2/b.jpg": b"bb"}
    assert set(listing(source)) == {"010/0101.jpg", "zzz/0101.jpg"}


def test_streaming_classification_recovers_from_a_failed_batch(spark, scratch):
    import pytest

    files = {"010/0101.jpg": b"ab", "010/a.jpg": b"a", "top.jpg": b"abc", "zzz/0101.jpg": b"cd", "zzz/b.jpg": b"bb"}
    source = build(os.path.join(scratch, "in"), files)
    out, logs, ckpt = (os.path.join(scratch, d) for d in ("out", "logs", "ckpt"))

    def failing():
        def predict(content):
            raise RuntimeError("model unavailable")
        return predict

    def run(factory):
        classify_and_route_stream(spark, source, out, logs, ckpt, factory, run_date="20230301", timeout_s=300)

    with pytest.raises(Exception):
        run(failing)
    assert not os.path.exists(out) or listing(out) == {}
    run(length_mod_10)
    run(length_mod_10)
    assert listing(out) == {"a.j/1/a.jpg": b"a", "top/3/top.jpg": b"abc", "b.j/2/b.jpg": b"bb"}
    assert set(listing(source)) == {"010/0101.jpg", "zzz/0101.jpg"}


def test_three_claimants_over_three_batches(spark, scratch):
    files = {"a/0101.jpg": b"ab", "b/0101.jpg": b"cd", "c/0101.jpg": b"ef", "a/x.jpg": b"x"}
    staged = build(os.path.join(scratch, "staged"), files)
    source, out = os.path.join(scratch, "in", "images"), os.path.join(scratch, "out")

    def arrive(rel):
        dst = os.path.join(source, rel)
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.rename(os.path.join(staged, rel), dst)

    def run():
        classify_and_route_stream(spark, source, out, os.path.join(scratch, "logs"), os.path.join(scratch, "ckpt"),
                                  length_mod_10, run_date="20230301", timeout_s=300)

    arrive("a/0101.jpg")
    arrive("a/x.jpg")
    run()
    assert listing(out) == {"010/2/0101.jpg": b"ab", "x.j/1/x.jpg": b"x"}
    arrive("b/0101.jpg")
    run()
    assert listing(out) == {"x.j/1/x.jpg": b"x"}
    arrive("c/0101.jpg")
    run()
    assert listing(out) == {"x.j/1/x.jpg": b"x"}
    assert set(listing(source)) == {"a/0101.jpg", "b/0101.jpg", "c/0101.jpg"}


def test_streaming_refuses_labels_that_are_not_folder_names(spark, scratch):
    source = build(os.path.join(scratch, "in"), {"010/a.jpg": b"a", "010/d.jpg": b"dddd"})
    out = os.path.join(scratch, "out")

    def labeller():
        return lambda content: "../escape" if len(content) == 1 else "ok"

    classify_and_route_stream(spark, source, out, os.path.join(scratch, "logs"), os.path.join(scratch, "ckpt"),
                              labeller, run_date="20230301", timeout_s=300)
    assert listing(out) == {"d.j/ok/d.jpg": b"dddd"}
    assert set(listing(source)) == {"010/a.jpg"}


def test_incremental_ingest_in_bounded_batches(spark, scratch):
    watched, target, ckpt = (os.path.join(scratch, d) for d in ("in", "table", "ckpt"))
    for i, day in enumerate(("2022-01-05", "2022-02-01", "2022-02-02")):
        drop(watched, f"drop-{i}.csv", [f"{i},{day},c,0100,1.5,1,2022-03-01T02:00:00Z\n"] * (i + 1))
    batches = incremental_ingest(spark, watched, target, ckpt, loads.TRANSACTIONS.schema, ("year", "month"),
                                 prepare=loads.TRANSACTIONS.prepare, max_files_per_trigger=1, timeout_s=300)
    assert batches == 3
    back = loads.read_loaded(spark, target, loads.TRANSACTIONS)
    assert collections.Counter((r.year, r.month) for r in back.collect()) == {(2022, 1): 1, (2022, 2): 5}


def test_images_are_listed_by_few_tasks_while_the_stream_runs(spark, scratch, monkeypatch):
    import os

    from lakehold.streaming import images as stream_images
    from lakehold.tuning import SMALL_FILES

    os.makedirs(f"{scratch}/images")
    with open(f"{scratch}/images/abc.jpg", "wb") as f:
        f.write(b"made up")
    current = lambda: {key: spark.conf.get(key, None) for key in SMALL_FILES}
    before, during, move = current(), [], stream_images.relocate
    monkeypatch.setattr(stream_images, "relocate", lambda plan: during.append(current()) or move(plan))
    stream_images.classify_and_route_stream(spark, f"{scratch}/images", f"{scratch}/out", f"{scratch}/logs", f"{scratch}/state", lambda: len)
    assert during == [SMALL_FILES] and current() == before and os.path.exists(f"{scratch}/out/abc/7/abc.jpg")
