import random
import re

from tests.llm.rows import ODD_TEXTS, random_texts
from tidemark.llm import personal_data

# All addresses and numbers here are made up for the tests.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_scan(text):
    found = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                found.append((list(FORMS).index(kind), *m.span()))
    return found


def test_usual_forms():
    rng = random.Random(8)
    parts = ["@", "@", ".", "-", "+", " ", "(", ")", "%", "_", "é", "a", "b.c", "1", "25", "255", "256", "0007", "4111 1111 1111 1111", "4111111111111112", "\n", "x@y.z"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert personal_data.scan(text) == plain_scan(text), text
    for text in ODD_TEXTS:
        assert personal_data.scan(text or "") == plain_scan(text or "")
    found = personal_data.scan("a.b%c@d.co, 1.2.3.4, 4111-1111-1111-1111 or +1 (555) 010-9999.")
    assert [kind for kind, _, _ in found] == [0, 1, 2, 3]


def test_long_runs_take_linear_time():
    for run in ("a" * 3_000_000, "1" * 3_000_000, "1 " * 1_000_000, "a@" * 1_000_000, "+" * 1_000_000, "1." * 1_000_000, "a" * 1_000_000 + "@b.c"):
        personal_data.others(run, personal_data.scan(run))


def test_patterns_lead_to_other_identifiers(spark):
    rng = random.Random(1)
    number = lambda: f"{rng.randrange(10**6, 10**7)}"
    texts = [f"please call me at +1 555 {number()} today" for _ in range(60)] + [f"write to ann{i}@mail.example now" for i in range(20)]
    texts += [f"order no. {number()} left" for _ in range(30)] + [f"invoice of +1 555 {number()} or {number()} units" for _ in range(9)]
    # Eight numbers follow a pattern of known ones. They make the pattern "ring on" trusted, which leads to the last number.
    numbers = [number() for _ in range(9)]
    hidden = [f"é call me at {n} today" for n in numbers[:8]] + [f"ring on {n}" for n in numbers] + ["write to bob@localhost now"]
    texts = [*hidden, *texts, *random_texts(50), *ODD_TEXTS, hidden[0]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, hidden[0], None, 2)], "doc_id long, text string, row string, kind int")
    rows = personal_data.personal_data(docs).collect()
    added = sorted((r.doc_id or 0, texts[r.doc_id or 0][s.start : s.end], s.kind) for r in rows for s in r.spans if s not in r.base)
    expected = [(i, n, "phone") for i, n in enumerate(numbers[:8] + numbers)] + [(17, "bob@localhost", "email")]
    assert added == sorted([*expected, expected[0], (len(texts) - 1, numbers[0], "phone")])
    assert len(rows) == len(texts) + 1 and sum(len(r.base) for r in rows) == 89


def test_no_rows(spark):
    assert personal_data.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
