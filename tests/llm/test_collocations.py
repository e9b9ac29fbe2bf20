import random
import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS
from tidemark.llm.collocations import collocations


def brute_force(rows, least, percent, most):
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        counts, n = Counter(), 0
        for own, text in rows:
            if (own or "und") != lang:
                continue
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split(r"[.,;:!?\n-\r]", lower):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows_of = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            rows_of.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows_of)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(5)
    words = ["the", "The", "new", "york", "times", "café", "日本", "of", "a", "\x00"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " "]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    texts += ["in the new york times today"] * 15 + ["x y z x y z x y z x y"] * 4
    return [(rng.choice(["en", "fr", None, "und"]), t) for t in texts + ODD_TEXTS]


def test_equals_counting_all_phrases(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, t, i, "en") for i, (lang, t) in enumerate(rows)], "lang string, text string, n long, words string")
    for least, percent, most in ((4, 100, 2000), (3, 80, 7)):
        got = collocations(docs, least, absorbed_percent=percent, most_phrases=most).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, least, percent, most)
        assert len(got) > 20


def test_large_products(spark):
    # 1000 a n passes 64 bits only on huge corpora, so the arithmetic is checked on its own.
    big = 3 * 10**13
    row = spark.range(1).selectExpr(f"(1000 * cast({big} as decimal(17,0)) * cast({big * 9} as decimal(17,0))) div (cast({big + 1} as decimal(17,0)) * cast({big + 7} as decimal(17,0))) s")
    assert row.first().s == 1000 * big * big * 9 // ((big + 1) * (big + 7))


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")).count() == 0
