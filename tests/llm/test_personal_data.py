"""Personal data spans against plain regular expressions in Python."""

import re

import pytest

from ratingworks.llm.personal_data import find_personal_data
from ratingworks.llm.queries import personal_data_spans

from .odd_rows import no_documents, odd_documents


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def expected(text):
    return [
        (kind, m.start(), m.end())
        for kind, (pattern, valid) in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if valid(m[0])
    ]


# Invented addresses and numbers, and near misses.
TEXTS = [
    "mail a.b@x.org, a@b.com_x@c.de and @no.com a@b x@y.z.",
    "😀 ip 1.2.3.4.5.6.7.8 and 999.1.1.1 or 010.0.0.255, 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111",
    "call +49 (30) 1234-567. or +1 2 or +++1234567890 +12 34567 89-",
    "IBAN DE89 3704 0044 0532 0130 00 but not DE89 3704 0044 0532 0130 01",
    "phone 030 1234 567 is local; 030 1234 567",
    "a" * 10_000 + "@",
    "1" * 10_000,
    "1.2.3.4 " * 3_000,
    None,
    "",
]


@pytest.mark.parametrize("make", ["made_up", "odd", "none"])
def test_base_kinds_equal_plain_patterns(spark, make):
    docs = {
        "made_up": lambda: spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"),
        "odd": lambda: odd_documents(spark),
        "none": lambda: no_documents(spark),
    }[make]()
    for row in find_personal_data(docs).collect():
        base = [(s["kind"], s["start"], s["end"]) for s in row["personal_data"] if s["kind"] in PATTERNS]
        assert base == expected(row["text"])


def test_checksums_and_context_add_spans(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").where("doc_id in (4, 5)")
    spans = {r["doc_id"]: r["personal_data"] for r in find_personal_data(rows).collect()}
    assert [TEXTS[4][s["start"] : s["end"]] for s in spans[4] if s["kind"] == "iban"] == ["DE89 3704 0044 0532 0130 00"]
    local = [s for s in spans[5] if s["kind"] == "local_phone"]
    assert local and all(s["score"] > 0.5 for s in local)


def test_ibans_end_where_their_country_says(spark):
    # Sample account numbers from public documentation, in made-up sentences.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = {
        f"{german} BIC COBADEFFXXX": [german],
        f"pay {british} EUR 500": [british],
        f"{german} {british} {norwegian} 12": [german, british, norwegian],
        f"{german.replace(' ', '')} {norwegian.replace(' ', '')} OK": [german.replace(" ", ""), norwegian.replace(" ", "")],
        f"{german}1 and {german}X": [],
    }
    for row in find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        text = row["text"]
        assert [text[s["start"] : s["end"]] for s in row["personal_data"] if s["kind"] == "iban"] == texts[text]


def test_stored_documents(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in personal_data_spans(spark, small_dir).collect():
        base = expected(texts[row["doc_id"]])
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(b[0] == k for b in base) for k in PATTERNS]
        assert row["spans"].startswith(",".join(f"{k}:{a}:{b}" for k, a, b in base))


def test_many_matches_in_one_text(spark):
    # Invented addresses; a name before every third raises its score.
    text = "".join(f"{'server ' if i % 3 == 0 else 'x' * 60} 10.{i % 250}.{i // 250 % 250}.7;{' ' * 41}" for i in range(60_000))
    spans = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()["personal_data"]
    found = [s for s in spans if s["kind"] == "ip"]
    assert [(s["start"], s["end"]) for s in found] == [(m.start(), m.end()) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text)]
    near = [bool(re.search("server", text[max(s["start"] - 40, 0) : s["start"]] + text[s["end"] : s["end"] + 40])) for s in found]
    assert [s["score"] > 0.8 for s in found] == near and any(near) and not all(near)
