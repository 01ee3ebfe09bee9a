import random

import numpy as np
from pyspark.sql import functions as F

from loadlens.llm.urls import bloom_filter, judge_urls, may_contain

LISTED = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
          ("www.example.com", "/de/x", "allow")]
CASES = {
    "http://a.NET/": ("a.net", "/", "net/", "block"),
    "https://example.net/en/1?q#f": ("example.net", "/en/1", "example.net/en/", "allow"),
    "https://b.a.example.net/en": ("b.a.example.net", "/en", "net/", "block"),
    "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
    "http://x.example.com/de/y#a/b": ("x.example.com", "/de/y", "example.com/de/", "block"),
    "http://www.example.com/de/xy": ("www.example.com", "/de/xy", "www.example.com/de/x", "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?/": ("a.net", "", None, "allow"),
    "http://É.net:80/": ("É.net:80", "/", None, "allow"),
    "no scheme.net/": ("", "", None, "allow"),
    "a://b://c.net/": ("b:", "//c.net/", None, "allow"),
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(CASES)] + [(0, "http://a.NET/", "x")],
                                  "page_id long, url string, host string")
    listed = spark.createDataFrame(LISTED, "host string, path string, verdict string")
    rows = judge_urls(pages, listed).collect()
    assert len(rows) == len(CASES) + 1
    for r in rows:
        assert tuple(r)[1:] == list(CASES.values())[r.page_id]
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), listed).count() == 0


def test_a_long_list_equals_trying_every_entry(spark):
    """10,000 entries of many lengths, some for one host and some inside others."""
    rng = random.Random(8)
    names = ["a", "b", "shop", "example", "co", "net", "org"]

    def made_up(labels, steps):
        return ".".join(rng.choices(names, k=labels)), "/" + "/".join("x" * rng.randrange(9) + str(rng.randrange(3)) for _ in range(steps))

    listed = {made_up(rng.randrange(1, 5), rng.randrange(30)): rng.choice(["allow", "block"]) for _ in range(12_000)}
    listed = [(*entry, verdict) for entry, verdict in listed.items()][:10_000]
    pages = [(i, "http://{}{}".format(*made_up(rng.randrange(1, 7), rng.randrange(4)))) for i in range(150)]
    pages += [(1000 + i, f"https://www.{host}{path}more?q") for i, (host, path, _) in enumerate(rng.sample(listed, 50))]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                       spark.createDataFrame(listed, "host string, path string, verdict string"))
    urls, hits = dict(pages), 0
    for r in found.collect():
        host, slash, path = urls[r.page_id].split("://")[1].split("?")[0].partition("/")
        fits = [(len(h + p), h + p, v) for h, p, v in listed if f".{host}".endswith(f".{h}") and (slash + path).startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))
        hits += bool(fits)
    assert hits >= 50


def test_filter_passes_all_listed_keys_and_few_others(spark):
    keys = spark.range(2000).select(F.concat(F.lit("host"), "id").alias("key"))
    bits = bloom_filter(keys)
    assert isinstance(bits, np.ndarray) and keys.where(~may_contain(F.col("key"), bits)).count() == 0
    others = spark.range(5000, 15000).select(F.concat(F.lit("host"), "id").alias("key"))
    assert others.where(may_contain(F.col("key"), bits)).count() < 500
