"""Keyword search, importance resampling and personal data against plain statements of what they return."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tapline.llm import personal_data, ranked_search, target_resampling

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def prose(draw: random.Random, count: int) -> str:
    return " ".join(draw.choice("River, stone light Étude-carries window7 early\nmarket bread the The of".split(" ")) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, null, empty and very long texts, a null id and a repeated row."""
    draw = random.Random(2)
    texts = [prose(draw, draw.randrange(1, 60)) + f" rare{draw.randrange(30)}" for _ in range(120)]
    texts += [texts[0]] * 15 + [texts[1] + " more"] * 3 + [None, "", " .,- \n", "x" * 70_000 + " rare1 yes", "rare2 " * 400]
    found = [(i, text, "row", 1.5) for i, text in enumerate(texts)]
    return [*found, found[3], (None, texts[4], "row", 1.5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string, score double").repartition(3)


def test_search_finds_the_same_documents_as_scoring_all(spark, docs, rows, monkeypatch):
    items = [(1, "The rare1 stone"), (2, "étude rare2 rare2 bread rare7"), (3, None), (4, "unknown"), (None, "RARE3"), (1, "window7"), (4, "unknown")]
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.best_documents(ranked_search.build_index(docs), asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counted = [(row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])]
    length = sum(counts.total() for _, counts in counted)
    holders = Counter(term for _, counts in counted for term in counts)
    want = Counter()
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, counts in counted:
            factor = 25 + 75 * counts.total() * len(counted) // length
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[term] + 1)))
                * (10**9 * counts[term] // (1000 * counts[term] + 8 * factor))
                for term in terms(text)
                if term in counts
            )
            if score:
                scored.append((-score, doc_id is None, doc_id))
        best = sorted(scored, key=lambda row: row[:2] + (row[2] or 0,))[:10]
        want.update((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1))
    assert Counter(map(tuple, found.collect())) == want


def test_search_without_documents_or_items_finds_nothing(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id int, text string")
    assert ranked_search.best_documents(ranked_search.build_index(docs.limit(0)), items).count() == 0
    assert ranked_search.best_documents(ranked_search.build_index(docs), items.limit(0)).count() == 0


def test_checksums_of_spans_of_any_length():
    draw = random.Random(1)
    spans = [draw.randbytes(size) for size in (1, 2, 3, 4, 63, 64, 65, 127, 128, 129, 1000, *range(5, 40))]
    ends = np.cumsum([len(span) for span in spans])
    got = target_resampling.span_checksums(np.frombuffer(b"".join(spans), np.uint8), ends - [len(span) for span in spans], ends)
    assert got.tolist() == [zlib.crc32(span) for span in spans]


def features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % target_resampling.BUCKETS for run in runs)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_features_of_texts_that_are_cut_in_pieces(rows, most, monkeypatch):
    monkeypatch.setattr(target_resampling, "PIECE_BYTES", 300)
    texts = [row[1] for row in rows]
    words, found = Counter(), [Counter() for _ in texts]
    for at, buckets, word_rows in target_resampling.text_buckets([text and text.encode() for text in texts], most):
        words.update(word_rows.tolist())
        for row, bucket in zip(at.tolist(), buckets.tolist()):
            found[row][bucket] += 1
    assert [(words[i], buckets) for i, buckets in enumerate(found)] == [features(text, most) for text in texts]


def test_resampling_draws_the_highest_noisy_weights(spark, docs, rows):
    target = ["Stone light, rare1", "market", None, ""]
    got = target_resampling.resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), percent=25)
    source, wanted = Counter(), Counter()
    for row in rows:
        source += features(row[1], 1)[1]
    for text in target:
        wanted += features(text, 1)[1]
    size = target_resampling.BUCKETS
    want = []
    for doc_id, text, *_ in rows:
        words, buckets = features(text, 1)
        weight = sum(
            n * math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + size) / ((source[b] + 1) * (wanted.total() + size))))
            for b, n in buckets.items()
        )
        draw = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, words, words, weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    able = sorted((row for row in want if row[1] >= 20), key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[5] = rank
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want))


def test_resampling_of_empty_tables(spark, docs, rows):
    nothing = spark.createDataFrame([], "text string")
    assert target_resampling.resample(docs.limit(0), nothing).count() == 0
    assert target_resampling.resample(docs, nothing).count() == len(rows)


def _luhn(digits):
    doubled = [2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text, digits: all(int(part) <= 255 for part in text.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda text, digits: 16 <= len(digits) <= 19 and _luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def plain_finds(text):
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, check) in PLAIN.items()
        for match in re.finditer(pattern, text or "")
        if check(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_plain_kinds_are_found_as_by_their_patterns():
    draw = random.Random(5)
    # Random strings of what addresses and numbers are made of, all invented.
    parts = ["a", "Zé", "@", ".", ".", "1", "25", "0", "+", "-", " ", "(", ")", "4111 1111", "1111-1111", "_", "x@y.de"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 25)))
        found = [find[:3] for find in personal_data.find_personal_data(text) if find[0] in PLAIN]
        assert found == plain_finds(text), text


def test_personal_data_of_all_rows(spark, workdir):
    # Invented addresses and numbers; the card and account numbers are published test numbers.
    texts = {
        1: "É mail a.b@c.org, IBAN DE89 3704 0044 0532 0130 00 AND",
        2: "account DE88 3704 0044 0532 0130 00",
        3: "amex 378282246310005",
        4: "378282246310005 of 078-05-1120",
        5: "SSN 078-05-1120 or 078-05-1120-9",
        6: "Tel. 030 1234567",
        7: None,
        8: "",
        9: "9" * 50_000 + "a" * 50_000,
        10: "+1 (212) 555-0100 or 10.0.0.1",
    }
    rows = [(i, text, 0, "x") for i, text in texts.items()] + [(None, texts[6], 0, "x"), (1, texts[1], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, found int, kind string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    got = personal_data.document_personal_data(spark, workdir).collect()
    assert Counter(row.doc_id for row in got) == Counter(row[0] for row in rows)
    added = {1: "account:23:50", 3: "short_card:5:20", 5: "social_security:4:15", 6: "local_phone:5:16"}
    for row in got:
        doc_id = 6 if row.doc_id is None else row.doc_id
        plain = plain_finds(texts[doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(find[0] == kind for find in plain) for kind in PLAIN]
        base = ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain)
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert row.spans == ",".join(filter(None, [base, added.get(doc_id)]))
    masked = personal_data.mask_documents(docs)
    assert masked.columns == docs.columns
    masked = {row.doc_id: row.text for row in masked.collect()}
    assert masked[1] == "É mail [email], IBAN [account] AND" and masked[10] == "[phone] or [ip]"
    assert masked[7] is None and masked[8] == "" and masked[2] == texts[2]
    assert personal_data.personal_spans(docs.limit(0)).count() == 0
