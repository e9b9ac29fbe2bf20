import base64
import gzip
import json
import random
import re
import textwrap
import urllib.parse

from tests.llm.rows import ODD_TEXTS
from tidemark.llm import credentials

# All keys and passwords here are made up for the tests.
KEY = "AKIA" + "EXAMPLE0EXAMPLE0"


def spans(text):
    return credentials.find_secrets(text)[1]


def test_open_secrets():
    text = f'é API_Key = "abc/123"; token: x1; ID {KEY} ' + "0a" * 12 + " ſecret=abcdefgh " + "f" * 23
    assert [text[a:b] for a, b, _ in credentials.scan(text)] == ['API_Key = "abc/123', KEY, "0a" * 12]
    assert [k for _, _, k in credentials.scan(text)] == [0, 1, 2]


def test_nested_layers_map_to_the_original_text():
    secret = "password=hunter2hunter2"
    layers = {
        "percent": urllib.parse.quote(secret),
        "percent twice": urllib.parse.quote(urllib.parse.quote(secret)),
        "unicode": secret.replace("=", "\\u003d"),
        "base64": base64.b64encode(secret.encode()).decode(),
        "gzip": base64.b64encode(gzip.compress(secret.encode())).decode(),
        "all": urllib.parse.quote(base64.b64encode(gzip.compress(json.dumps(base64.b64encode(secret.encode()).decode()).encode())).decode()),
    }
    for name, layer in layers.items():
        text = f"é before {layer} after"
        found = [text[a:b] for a, b, kind in spans(text) if kind == 0]
        assert found and all(f in layer for f in found), name
        assert credentials.redact(text, [s[:2] for s in spans(text)]).endswith(" after")


def test_finds_among_escapes_are_exact():
    before, secret, after = "all of this is escaped: ", "password=hunter2hunter2", " and this is harmless 😀"
    percent = lambda t: "".join(f"%{b:02X}" for b in t.encode())
    utf16 = lambda t: "".join(f"\\u{u:04x}" for u in memoryview(t.encode("utf-16-le")).cast("H"))
    for escape in (percent, utf16, lambda t: percent(percent(t)), lambda t: percent(utf16(t))):
        text = "é " + escape(before) + escape(secret) + escape(after)
        found = spans(text)
        assert [text[a:b] for a, b, _ in found] == [escape(secret)]
        assert credentials.redact(text, [s[:2] for s in found]) == "é " + escape(before) + "[secret]" + escape(after)


def test_open_secrets_equal_plain_patterns():
    # The stated patterns as they are; every match counts that is long enough.
    plain = (
        (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 20),
        (r"[0-9a-f]+", 0, 24),
    )
    rng = random.Random(4)
    parts = ["password", "PASSWD", "api_key", "ApiKey", "token", "secret", "ſecret", "=", ":", " ", '"', "'", "abc", "x1", "AKIA", "ABCDEFGH12", "0a" * 6, "f" * 23, "é", "\n", "-"]
    n = 0
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        wanted = []
        for kind, (pattern, group, least) in enumerate(plain):
            found = re.finditer(pattern, text, re.ASCII | (re.I if kind == 0 else 0))
            wanted += [(m.start(), m.end(), kind) for m in found if len(m[group]) >= least]
        assert credentials.find_secrets(text)[0] == sorted(wanted), text
        n += len(wanted)
    assert n > 1000


def test_every_place_of_a_repeated_encoded_secret():
    for layer in (base64.b64encode(b"password=hunter2hunter2"), base64.b64encode(gzip.compress(b"token: hunter2hunter2"))):
        layer = layer.decode()
        text = f"first {layer} then {layer} end"
        second = text.rindex(layer)
        assert spans(text) == [(6, 6 + len(layer), 0), (second, second + len(layer), 0)]
        assert credentials.redact(text, [s[:2] for s in spans(text)]) == "first [secret] then [secret] end"


def test_base64_over_several_lines():
    rng = random.Random(3)
    noise = lambda n: bytes(rng.choices(b"xyz ,.", k=n))
    for width, end in ((64, "\n"), (76, "\r\n"), (76, "\n    ")):
        wrap = lambda data: end.join(textwrap.wrap(base64.b64encode(data).decode(), width))
        for size in range(30, 60):
            block = wrap(noise(size) + b" password=hunter2hunter2 " + noise(200))
            for text in (f"Key:{end}{block}{end}end", f"-----BEGIN CERTIFICATE-----{end}{block}{end}-----END CERTIFICATE-----"):
                found = spans(text)
                assert found and all(text.index(block) <= a < b <= text.index(block) + 3 * width for a, b, _ in found)
            packed = wrap(gzip.compress(noise(size * 5) + b" password=hunter2hunter2 "))
            text = f"Key:{end}{packed}{end}end"
            assert (text.index(packed), 0) in [(a, kind) for a, _, kind in spans(text)] and credentials.find_secrets(text)[2] == 0


def test_decoded_text_need_not_be_utf8():
    secret = "é password=hunter2hunter2 é"
    for name in ("latin-1", "utf-16", "utf-16-le", "utf-16-be"):
        layer = base64.b64encode(secret.encode(name)).decode().rstrip("=")
        assert spans(f"run {layer} now") == [(4, 4 + len(layer), 0)], name
    assert spans("%E9%70assword%3Dhunter2hunter2")


def test_layers_end():
    assert spans("%2525252525 \\u005cu005c \\ud800 %ff%fe " + "QUFB" * 2000) == []
    assert {kind for _, _, kind in spans("%" + "25" * 3000)} == {2}


def test_compressed_layers_are_read_whole(monkeypatch):
    layer = base64.b64encode(gzip.compress(b"- " * 34_000_000 + b"password=hunter2hunter2")).decode()
    assert spans(layer) == [(0, len(layer), 0)]
    monkeypatch.setattr(credentials, "_PIECE", 600)
    monkeypatch.setattr(credentials, "_IN_MEMORY", 3000)
    secret = b" password=hunter2hunter2 "
    inner = base64.b64encode(gzip.compress(b"b " * 30_000 + secret))
    layers = {
        "large": gzip.compress(b"z" * 70_000 + secret),
        "large in large": gzip.compress(b"a " * 9_000 + inner),
        "escapes in large": gzip.compress(b"a " * 9_000 + b"%70assword%3Dhunter2hunter2"),
        "members": gzip.compress(b"a") + gzip.compress(b"b") + b"\0\0" + gzip.compress(secret),
        "behind": gzip.compress(b"a") + secret,
    }
    for name, data in layers.items():
        layer = base64.b64encode(data).decode().rstrip("=")
        assert credentials.find_secrets(f"é {layer} after")[1:] == ([(2, 2 + len(layer), 0)], 0), name
    # Deliberately damaged: a wrong checksum, and an end that is missing.
    for data in (gzip.compress(secret)[:-8] + b"\1" * 8, gzip.compress(secret)[:-8]):
        layer = base64.b64encode(data).decode().rstrip("=")
        assert credentials.find_secrets(layer)[1:] == ([(0, len(layer), 0)], 1)


def test_every_row_comes_back(spark):
    texts = [*ODD_TEXTS, f"x {KEY}", f"x {KEY}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = credentials.secret_spans(rows).orderBy("doc_id").collect()
    assert [len(r.spans) for r in got] == [int(t == "a" * 5000) for t in ODD_TEXTS] + [1, 1]
    assert tuple(got[-1].base[0]) == ("access", 2, 22)
