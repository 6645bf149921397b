"""Secrets, URLs, benchmark passages, quality and the pipeline. All texts, hosts and credentials are made up."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import importlib
import lzma
import os
import random
import tracemalloc
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pandas as pd

from casework.llm import decontaminate, quality, secret_scan, url_filter
from odd_texts import ODD_TEXTS


def test_plain_secrets():
    # Made-up credentials.
    text = "Password: 'hunter2hunter2' token: secret: abcdefghij AKIA" + "Z" * 12 + " " + "0f" * 16 + " ſecret=abcdefghij"
    kinds = [(s.kind, text[s.start : s.end]) for s in secret_scan.plain_spans(text)]
    assert kinds == [("assign", "Password: 'hunter2hunter2"), ("access", "AKIA" + "Z" * 12), ("hex", "0f" * 16)]


def test_secrets_under_layers_of_encoding():
    inner = base64.b64encode(gzip.compress(b"password = made-up-credential", mtime=0)).decode()      # made up for the test
    outer = urllib.parse.quote(base64.b64encode(f"see {inner} here".encode()).decode(), safe="")
    text = f"before {outer} after pass%77ord%3Dmade-up-one \\u0074oken=made-up-two"
    plain, found = secret_scan.scan(text)
    assert plain == []
    hidden = {text[s.start : s.end] for s in found}
    assert hidden >= {outer.split("%3D")[0], "pass%77ord%3Dmade-up-one", "\\u0074oken=made-up-two"}


def test_escaped_values_are_read_with_their_keys():
    # Made-up credentials.
    for text in ('"token": "abc\\u002bdef12345"', "token = abc%2Bdef123456", "&#x74;oken : abc%2Bdef\\x31\\x32"):
        plain, found = secret_scan.scan(f"so {text}")
        assert plain == []
        assert text.strip('"') in {f"so {text}"[s.start : s.end] for s in found}


def test_base64_is_read_across_lines_and_in_any_encoding():
    secret = "password = made-up-credential"  # made up for the test
    noise = " ".join(map(str, range(900, 1000)))
    zipped = base64.encodebytes(gzip.compress(f"{noise} {secret} {noise}".encode(), mtime=0)).decode().strip()
    wrapped = base64.encodebytes(f"{'x' * 40} {secret} {noise}".encode()).decode().strip()
    wide = base64.b64encode(secret.encode("utf-16")).decode()
    binary = base64.b64encode(b"\0\1\xff " + secret.encode() + b"\0").decode()
    for block in (zipped, wrapped, wrapped.replace("\n", "\r\n    "), wrapped.replace("\n", "\\n"), wide, binary):
        for text in (f"see {block}", f"see\n{block}\nand more", f"an-identifier-of-some-length\n{block}\n"):
            plain, found = secret_scan.scan(text)
            assert plain == []
            assert any(block.startswith(text[s.start : s.end][:40]) or block in text[s.start : s.end] for s in found), text


def test_all_members_of_an_archive_are_read_up_to_a_fault():
    parts = [b"%d password = made-up-%08d " % (n, n) * 50 for n in range(3)]  # made up for the test
    for pack in (lambda x: gzip.compress(x, mtime=0), bz2.compress, lzma.compress, zlib.compress):
        packed = b"".join(map(pack, parts))
        assert b"".join(secret_scan.unpacked(packed)) == b"".join(parts)
    first, second = gzip.compress(parts[0], mtime=0), gzip.compress(random.Random(1).randbytes(5000) + parts[1], mtime=0)
    assert b"".join(secret_scan.unpacked(first + second[:3000])).startswith(parts[0])
    assert b"".join(secret_scan.unpacked(first[:-8])) == parts[0]
    _, found = secret_scan.scan(base64.b64encode(gzip.compress(b"nothing here", mtime=0) + first[:-4]).decode())
    assert [s.kind for s in found] == ["assign"]


def test_a_large_layer_takes_little_memory():
    secret = b"\ntoken = made-up-credential\n"  # made up for the test
    text = base64.b64encode(gzip.compress(b"ab \n" * 8_000_000 + secret + b" " * 8_000_000, mtime=0)).decode()
    tracemalloc.start()
    _, found = secret_scan.scan(f"see {text}")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [s.kind for s in found] == ["assign"]
    assert peak < 3 * secret_scan.IN_MEMORY


def test_data_that_unpacks_to_itself_ends(monkeypatch):
    monkeypatch.setattr(secret_scan, "unpacked", lambda data: iter([bytes(data)]))
    assert secret_scan.scan(base64.b64encode(gzip.compress(b"x" * 99, mtime=0)).decode()) == ([], [])


def test_secret_scan_of_odd_rows(odd_corpus):
    assert secret_scan.find_secrets(odd_corpus).where("size(all_spans) > 0").count() == 0


RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("block", "bad.net", "/")]


def test_rules_and_links_judge_urls(spark):
    link = '<a href="http://{}/x">x</a>'
    rows = [
        (1, "http://www.Example.com/en/1?q", ""), (2, "https://notexample.com/en/", link.format("liked.org")),
        (3, "x://bad.net/", ""), (4, "http://liked.org/a#b", ""), (5, "http://fan.org", link.format("bad.net")),
        (6, None, None), (7, "no url", None), (8, "http://alone.org/\nx?y", ""), (8, "http://alone.org/\nx?y", ""),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == {
        1: ("www.example.com", "/en/1", "example.com/en/", "block"), 2: ("notexample.com", "/en/", "com/", "allow"),
        3: ("bad.net", "/", "bad.net/", "block"), 4: ("liked.org", "/a", None, "allow"), 5: ("fan.org", "", None, "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("alone.org", "/\nx", None, "allow"),
    }
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_distrust_reaches_hosts_many_links_away(spark):
    hosts = [*(f"h{i}.org" for i in range(36)), "bad.net"]
    rows = [(i, f"http://{a}/", f'<a href="http://{b}/">x</a>') for i, (a, b) in enumerate(zip(hosts, hosts[1:]))]
    pages = spark.createDataFrame([*rows, (99, "http://bad.net/", "")], "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.judge_urls(pages, RULES).collect()} == {"block"}


def test_strangers_under_a_public_suffix_share_nothing(spark):
    rows = [(1, "http://bad.co.uk/", ""), (2, "http://shop.co.uk/", ""), (3, "http://www.bad.co.uk/", ""), (4, "http://a.pages.io/", "")]
    pages = spark.createDataFrame([*rows, (5, "http://b.pages.io/", "")], "page_id long, url string, html string")
    rules = [url_filter.Rule("block", "bad.co.uk", "/x"), url_filter.Rule("block", "bad.co.uk", "/"), url_filter.Rule("block", "a.pages.io", "/")]
    verdicts = lambda **options: {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, **options).collect()}
    assert verdicts() == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "block"}
    assert verdicts(public_suffix=url_filter.PUBLIC_SUFFIX + "|pages[.]io")[5] == "allow"


def test_ranks_equal_a_plain_page_rank(spark):
    rng = random.Random(4)
    edges = {(rng.choice("abcdefgh"), rng.choice("abcdefgh")): rng.randint(1, 5) for _ in range(25)}
    seeds = {"a": 3.0, "b": 1.0}
    rows = spark.createDataFrame([("k", a, b, n) for (a, b), n in edges.items()], "kind string, source string, target string, links long")
    found = url_filter.spread(rows, spark.createDataFrame([("k", h, w) for h, w in seeds.items()], "kind string, host string, weight double"))
    ranks = {h: w / 4 for h, w in seeds.items()}
    for _ in range(200):
        passed = {h: (1 - url_filter.DAMPING) * w / 4 for h, w in seeds.items()}
        for (a, b), n in edges.items():
            share = n / sum(m for (x, _), m in edges.items() if x == a)
            passed[b] = passed.get(b, 0) + url_filter.DAMPING * ranks.get(a, 0) * share
        ranks = passed
    got = {r.host: r.rank for r in found.collect() if r.rank}
    assert got.keys() == {h for h, r in ranks.items() if r}
    assert all(abs(got[h] - ranks[h]) < url_filter.TOLERANCE * 6 for h in got)


def test_benchmark_passages_are_found_and_others_left_alone(spark, corpus, odd_corpus):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=n)) for n in (14, 30, 59)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, ""), (9, None)], "item_id long, text string")
    other = " ".join(rng.choices(words, k=200))
    changed = items[2].split()
    changed[57] = "new"
    rows = [(1, other), (2, f"{other}. {items[0].upper()}! {other}"), (3, items[1]), (4, f"{other}\n{' '.join(changed)}"),
            (5, other + " " + " ".join(items[2].split()[:25])), (3, items[1])]
    got = {(r.id, r.item_id) for r in decontaminate.contaminated_windows(corpus(rows), benchmark).collect()}
    assert got == {(2, 0), (3, 1), (4, 2)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(corpus(rows), benchmark).collect()} == {1, 5}
    assert decontaminate.drop_contaminated(odd_corpus, benchmark).count() == len(ODD_TEXTS) + 3
    assert decontaminate.drop_contaminated(corpus(rows), benchmark.limit(0)).count() == len(rows)


def test_benchmark_passages_with_moved_parts_are_found(spark, corpus):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    item, before, after = (rng.choices(words, k=n) for n in (59, 100, 100))
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    moved = " ".join([*before, *item[15:], *item[:15], *after])
    (got,) = decontaminate.contaminated_windows(corpus([(1, moved)]), benchmark).collect()
    assert (got.first_word, got.similarity) == (100, 51 / 59)


def test_the_same_windows_as_comparing_all(spark, corpus):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    items = [rng.choices(words, k=n) for n in (3, 12, 30, 30, 45)]
    texts = [items[0], items[3][4:]]
    for _ in range(60):
        text = rng.choices(words, k=rng.randrange(30))
        for item in rng.choices(items, k=2):
            part = [rng.choice(words) if rng.random() < 0.02 else w for w in item]
            turn = rng.choice([0, 0, len(part) // 2])
            text += part[turn:] + part[:turn] + rng.choices(words, k=rng.randrange(5))
        texts.append(text)

    def shingles(x):
        return [tuple(x[i : i + 5]) for i in range(max(1, len(x) - 4))]

    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own, all_of = Counter(shingles(item)), shingles(text)
            for start in range(len(all_of)):
                window = Counter(all_of[start : start + own.total()])
                found = (window & own).total() / (window | own).total()
                if found >= 0.8:
                    expected[d, i] = max(expected.get((d, i), 0), found)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontaminate.contaminated_windows(corpus([(d, " ".join(x)) for d, x in enumerate(texts)]), benchmark).collect()
    assert len(expected) > 40
    assert {(r.id, r.item_id): r.similarity for r in found} == expected


def test_quality_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    judged = quality.judge(docs, labels.where("doc_id % 2 = 0")).select("row.doc_id", "kept")
    held_out = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").collect()
    assert len(held_out) > 500
    assert sum(r.kept == (r.quality == 1) for r in held_out) / len(held_out) > 0.98


def test_shares_shrink_as_in_a_plain_computation(spark):
    rng = np.random.default_rng(7)
    scores = pd.DataFrame([
        (f"h{h}" if h else None, f"p{p}", base + shift + x)
        for h, base in enumerate(rng.normal(0, 1.5, 12)) for p, shift in enumerate(rng.normal(0, 0.7, 3))
        for x in rng.normal(0, 1, rng.integers(1, 40))
    ], columns=["host", "path", "text_odds"])
    got = {(r.host, r.path): r["shift"] for r in quality.site_shares(spark.createDataFrame(scores)).collect()}
    x = scores.assign(p=1 / (1 + np.exp(-scores.text_odds)), host=scores.host.fillna("none"))
    paths, hosts, n, share = x.groupby(["host", "path"]).p, x.groupby("host").p, len(x), x.p.mean()
    noise = ((x.p - paths.transform("mean")) ** 2).sum() / (n - paths.ngroups)
    size = {k: (g.size() ** 2) for k, g in (("path", paths), ("host", hosts))}
    between = lambda a, b, freedom, weight: max(0, (((a - b) ** 2).sum() - freedom * noise) / weight)
    host_spread = between(hosts.transform("mean"), share, hosts.ngroups - 1, n - size["host"].sum() / n)
    inner = (size["path"].groupby("host").sum() / hosts.size()).sum()
    path_spread = between(paths.transform("mean"), hosts.transform("mean"), paths.ngroups - hosts.ngroups, n - inner)
    logit = lambda p: np.log(p / (1 - p))
    assert host_spread > 0 and path_spread > 0
    for (host, path), own in paths:
        above = hosts.get_group(host)
        a, b = (len(g) * s / (len(g) * s + noise) for g, s in ((above, host_spread), (own, path_spread)))
        want = b * own.mean() + (1 - b) * (a * above.mean() + (1 - a) * share)
        assert abs(got[None if host == "none" else host, path] - logit(want) + logit(share)) < 1e-6


def test_toxic_texts_get_a_chance_of_their_own(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge(docs, labels.where("doc_id % 2 = 0")).select("row.doc_id", "toxicity")
    held_out = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    ranks, toxic = held_out.toxicity.rank(), held_out.toxic == 1
    better = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert better > 0.95


def test_quality_bears_odd_rows_and_missing_labels(spark, corpus, odd_corpus):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(odd_corpus, none).count() == len(ODD_TEXTS) + 3
    some = spark.createDataFrame([(5, 0), (6, 1), (7, 1), (None, 1), (3, None)], "doc_id long, quality int")
    judged = quality.judge(odd_corpus, some)
    assert judged.where("quality between 0 and 1").count() == len(ODD_TEXTS) + 3
    assert quality.good_documents(corpus([]), some).columns == odd_corpus.columns


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    pipeline = importlib.import_module("corpus_pipeline")
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    result = pipeline.run(spark, root).collect()
    assert result and len({r.doc_id for r in result}) == len(result) < docs.count()
    assert all(r.ids for r in result)
    texts = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in docs.where("text is not null").collect()}
    assert all(r.decoded_sha256 == texts[r.doc_id] for r in result)
