"""Whole results of the text operators against plain statements of what they return."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyarrow import fs
from pyspark.sql import functions as F

from tapline.llm import language_model, quality_rules, secret_scan, simhash_dedup, sorted_arrays, token_counts, url_filter

WORDS = "the of river stone light carries window early market bread étude 7 x,y".split()
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, and odd texts."""
    draw = random.Random(11)
    prose = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    base = prose(400)
    near = [base.replace(" ", "  ", i % 2) + f" End{i}" for i in range(40)]
    return [None, "", " \n", "one", "One", "one two", "ONE\ttwo three", *near, base, base, *(prose(draw.randint(1, 60)) for _ in range(60)), "İ É\x0bz\xa0z"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * i + 1, text) for i, text in enumerate(texts)], "doc_id bigint, text string")


def test_fingerprints_and_components_of_whole_texts(docs, texts):
    def fingerprint(text):
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    component = list(range(len(prints)))
    for _ in prints:
        lowest = [min(c for p, c in zip(prints, component) if (p ^ own).bit_count() <= 3) for own in prints]
        if lowest == component:
            break
        component = lowest
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash_dedup.near_duplicate_classes(docs).collect()}
    assert found == {3 * i + 1: (f"{p:016x}", 3 * c + 1) for i, (p, c) in enumerate(zip(prints, component))}


def test_token_counts_and_unigram_scores_of_whole_texts(docs, texts):
    held = {3 * i + 1: zlib.crc32(str(3 * i + 1).encode()) % 10 == 0 for i in range(len(texts))}
    tokens = {3 * i + 1: [*WORD.findall(lower(text)), None] for i, text in enumerate(texts)}
    counts = Counter(token for i, found in tokens.items() if not held[i] for token in found)
    total = sum(counts.values())
    rows = language_model.text_scores(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(own), total)
        assert row.n_known == sum(counts[token] > 0 for token in own)
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in own)
        assert row.base_score == pytest.approx(base)


def test_known_forms_of_secrets_in_whole_texts(spark):
    # All keys and passwords here are made up for the test.
    draw = random.Random(12)
    parts = ["password", "Api_Key", "token", "=", ": ", "'", " ", "\n", "é", "AKIA", "abc123", "0f" * 13, "QRSTUVWX12345678", "x-y", "secret", "."]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(400)]
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = secret_scan.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, fits)) in enumerate(patterns.items()) for m in re.finditer(pattern, texts[row.doc_id]) if fits(m)]
        listed = [span for _, _, span in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(kind) for s in listed) for kind in patterns]
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_random_strings_of_each_alphabet_and_ordinary_identifiers(spark):
    # All strings are made up for the test.
    draw = random.Random(13)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"digits": digits, "small": letters + digits, "capitals": letters.upper() + digits, "all": letters + letters.upper() + digits}
    rows = [(name, "".join(draw.choices(alphabet, k=22 if name == "digits" else 32))) for name, alphabet in alphabets.items() for _ in range(100)]
    nouns = "user account session window market backup server report invoice customer setting archive".split()
    joined = lambda mark: mark.join(draw.choices(nouns, k=4)) + mark + str(draw.randint(1, 99))
    rows += [("names", joined(draw.choice("_-./"))) for _ in range(100)]
    uuid = lambda: "-".join("".join(draw.choices("0123456789abcdef", k=k)) for k in (8, 4, 4, 4, 12))
    rows += [("uuids", uuid()) for _ in range(100)] + [("uuids", f"items/{uuid()}.")]
    texts = spark.createDataFrame([(f"see {text} here" if i % 2 else text, name) for i, (name, text) in enumerate(rows)], "text string, doc_id string")
    spans = secret_scan.secret_spans(texts).where("spans != ''").groupBy("doc_id").count().collect()
    found = dict(map(tuple, spans))
    assert all(found.get(name, 0) >= 95 for name in alphabets), found
    assert found.get("names", 0) <= 2 and "uuids" not in found, found


def test_hosts_are_judged_by_what_their_pages_hold(spark):
    bad, good = "<p>Casino and POKER, slots, jackpot</p>", "<p>casino casino casino of the old town</p>"
    urls = [(i, f"http://lucky-wheel.org/{i}", bad) for i in range(20)] + [(100 + i, f"http://calm-river.org/{i}", good) for i in range(40)]
    urls += [(200, "http://luckywheel.example.org/", None), (201, "http://calmriver.example.org/", None), (202, None, bad)]
    pages = spark.createDataFrame(urls, "page_id int, url string, html string")
    blocked = {row.page_id for row in url_filter.url_verdicts(pages).where("verdict = 'block'").collect()}
    assert blocked == {*range(20), 200}
    assert url_filter.url_verdicts(pages.drop("html")).where("verdict = 'block'").count() == 0


def test_binomial_chances_of_very_many_labels(spark):
    n, share = 1_000_000_000, 0.0125
    spread = math.sqrt(n * share * (1 - share))
    cases = spark.createDataFrame([(int(n * share - z * spread), n) for z in (1, 3)], "k bigint, n bigint")
    chances = [row[0] for row in cases.select(quality_rules._at_most(F.col("k"), F.col("n"), share)).collect()]
    assert chances == pytest.approx([math.erfc(z / math.sqrt(2)) / 2 for z in (1, 3)], rel=1e-2)


def test_token_counter_remembers_short_parts_only():
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    texts = ["ab " * 3 + "xyz" * 5_000 + " ab", "ab"]
    want = [len(found) for found in counter.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts).tolist() == want == counter.count(texts).tolist()
    assert max(map(len, counter.known)) <= token_counts.REMEMBERED_CHARS


def test_stored_arrays_are_found_and_copied_once(spark, tmp_path):
    table = spark.range(-5_000, 5_000).select((F.col("id") * 3).alias("key"), F.col("id").alias("value"))
    arrays = sorted_arrays.write_sorted_arrays(table, "numbers")
    assert arrays.lookup(np.array([-15_001, -15_000, 0, 1, 14_997])).tolist() == [0, -5_000, 0, 0, 4_999]
    assert sum(arrays.rows) == 10_000 and arrays.find(np.array([-15_000, 14_997]))[0].tolist() == [0, 9_999]
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "a").write_bytes(np.arange(4).tobytes())
    store, copy = fs.SubTreeFileSystem(str(tmp_path / "store"), fs.LocalFileSystem()), str(tmp_path / "copy")
    assert sorted_arrays._local_copy(store, "a", copy) == copy
    (tmp_path / "store" / "a").write_bytes(b"")
    sorted_arrays._local_copy(store, "a", copy)  # the copy that is there serves
    assert np.memmap(copy, np.int64, "r").tolist() == [0, 1, 2, 3]
