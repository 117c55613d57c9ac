"""Secrets and personal data: patterns against plain regular expressions, learnt formats on tokens kept apart.

All credentials and personal data here are made up for the tests.
"""

import random
import re

from reelkit.llm import personal_data, secret_scan
from tests.llm.odd_rows import assert_kept, documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def random_texts(alphabet, count=4000, seed=2):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(count)]


def test_secret_patterns():
    formats = secret_scan.infer_formats(secret_scan.labelled_tokens(20))
    pieces = ["token", "API_key", "apikey", "Secret", " ", "=", ":", '"', "'", "0123abc", "deadbeefdeadbeef", "AKIA", "QWERTY12345678", "é"]
    for text in random_texts(pieces):
        want = {("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12}
        want |= {("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18}
        want |= {("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16}
        assert {s for s in secret_scan.secret_spans(text, formats) if s[0] != "inferred"} == want


def test_inferred_formats_tell_new_credentials_from_ordinary_tokens():
    formats = secret_scan.infer_formats(secret_scan.labelled_tokens())
    unseen = secret_scan.labelled_tokens(seed=99)
    found = [(name != secret_scan.ORDINARY, secret_scan.is_credential(token, formats)) for name, token in unseen if len(token) >= 24]
    assert sum(a and b for a, b in found) >= 0.9 * sum(a for a, _ in found)
    assert sum(b and not a for a, b in found) <= 0.02 * sum(not a for a, _ in found)


def test_redaction_and_odd_rows(spark):
    docs = documents(spark, [(1, 'é token = "0123456789abcdef0123" end'), (2, None)])
    rows = secret_scan.find_secrets(docs, redacted=True).orderBy("doc_id").collect()
    assert rows[0].text == 'é [secret]" end' and [s.kind for s in rows[0].secrets] == ["assign", "hex"]
    assert rows[1].text is None and rows[1].secrets == []
    assert_kept(documents(spark), secret_scan.find_secrets(documents(spark)))
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()


def test_addresses_with_very_many_leading_zeros():
    text = "0" * 5000 + "1.2.3.4 and " + "0" * 5000 + "999.2.3.4"
    assert personal_data.pattern_spans(text) == [("ip", 0, 5007)]


def test_personal_patterns():
    for text in random_texts("a1@@.. -_é"):
        spans = personal_data.pattern_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
    for text in random_texts("0129....  "):
        want = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == "ip"] == want
    text = "pay 4539 1488 0343 6467 or 4539148803436468, call +1 (017) 555-7713 or +12"
    assert [(s[0], text[s[1]:s[2]]) for s in personal_data.pattern_spans(text)] == [
        ("card", "4539 1488 0343 6467"), ("phone", "+1 (017) 555-7713")]


def test_field_tags_unseen_sequences():
    field = personal_data.ShapeField(personal_data.labelled_table())
    table = personal_data.labelled_table(200, seed=99)
    decoded = field.decode([personal_data.token_features([token for token, _ in row]) for row in table])
    pairs = [(tag, personal_data.TAGS[found]) for row, (tags, _) in zip(table, decoded) for (_, tag), found in zip(row, tags)]
    assert sum(a == b for a, b in pairs) >= 0.97 * len(pairs)
    text = "reach me on (017) 555-7713 today, version 3."
    assert personal_data.modelled_spans([text], field, [[]]) == [[("phone_like", 12, 26)]]


def test_addresses_with_long_street_names():
    field = personal_data.ShapeField(personal_data.labelled_table())
    for address in ("221 Washington Street", "1600 Pennsylvania Avenue", "48 Martin Luther King Avenue", "7 Lane Road"):
        for text in (f"she lives at {address} now", f"{address}, second floor", address):
            start = text.index(address)
            assert personal_data.modelled_spans([text], field, [[]]) == [[("address", start, start + len(address))]]


def test_long_lists_of_numbers_are_read_whole():
    field = personal_data.ShapeField(personal_data.labelled_table())
    for line in ("(017) 555-{}", "call (017) 555-{} now"):
        lines = [line.format(1000 + i) for i in range(60)]
        text = "\n".join(lines)
        spans = personal_data.modelled_spans([text], field, [[]])[0]
        assert [text[start:end] for _, start, end in spans] == [f"(017) 555-{1000 + i}" for i in range(60)]


def test_personal_data_in_odd_rows(spark):
    assert_kept(documents(spark), personal_data.find_personal_data(documents(spark)))
    assert personal_data.find_personal_data(documents(spark, [])).isEmpty()
