"""Classification, routing and relocation over small file trees built by the tests.

The predictor here is made up: it answers the byte length modulo 10.
"""

import hashlib
import json
import os

import pytest

from lakehold.operators.classify import HttpPredictor, register_predictor

TREE = {
    "top.jpg": b"a",
    "010/0101.jpg": b"ab",
    "010/a b.jpg": b"ab",
    "010/n.txt": b"x",
    "010/UP.JPG": b"abc",
    "010/empty.jpg": b"",
    "010/_h.jpg": b"a",
    "010/.h.jpg": b"a",
    "010/deep/x.jpg": b"a",
}


def length_mod_10():
    return lambda content: len(content) % 10


def build(root, files):
    for rel, data in files.items():
        path = os.path.join(root, "images", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return os.path.join(root, "images")


def listing(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            p = os.path.join(d, n)
            out[os.path.relpath(p, root)] = open(p, "rb").read()
    return out


def test_registered_predictor_from_sql(spark):
    register_predictor(spark, "predict_image_test", length_mod_10)
    spark.createDataFrame([("a", b"abc"), ("b", b""), ("c", None)], "path string, content binary") \
        .createOrReplaceTempView("files_test")
    got = dict(spark.sql("SELECT path, predict_image_test(content) FROM files_test").collect())
    assert got == {"a": "3", "b": "0", "c": None}


def test_http_predictor_with_injected_transport():
    seen = {}

    def transport(url, body, headers):  # stands in for the network; made up for the test
        seen["url"], seen["body"], seen["ct"] = url, body, headers["Content-Type"]
        return json.dumps({"class_id": 7}).encode()

    predictor = HttpPredictor("http://model.invalid/predict", transport=transport)
    assert predictor(b"\x00bytes") == 7
    assert seen["url"] == "http://model.invalid/predict"
    assert b'name="file"' in seen["body"] and b"\x00bytes" in seen["body"]
    assert seen["ct"].startswith("multipart/form-data; boundary=")
