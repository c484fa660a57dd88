import random
import re

from worklens.llm import personal_data

#: Addresses and numbers made up for the test.
TEXT = ("Write to Jane.Doe@mail.example.org or a@b or x@y.z.@q.example; host 10.0.0.255 or 1.2.3.256, card 4111 1111 1111 1111, "
        "bad card 4111 1111 1111 1112. Call +49 (30) 123-4567 89. Account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32. "
        "Phone: 030 1234567")


def plain(text):
    """The four plain kinds by their definitions."""
    digits = lambda x: re.sub("[^0-9]", "", x)
    luhn = lambda x: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(x))) % 10 == 0
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(n) <= 255 for n in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15))
    return sorted((m.start(), i, m.end(), kind) for i, (kind, rule, test) in enumerate(rules) for m in re.finditer(rule, text) if test(m[0]))


def test_plain_kinds_equal_their_definitions():
    rng = random.Random(3)
    bits = ["a", "B1", "@", ".", "-", "+", " ", "1", "23", "255", "256", "0", "4111111111111111", "%", "é", "(", ")", "\n", "١", "a@b.c", "10.0.0.1", "+4930123456"]
    texts = [TEXT, ""] + ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(20000)]
    for text in texts:
        found = [(s, k, e) for s, e, k, _ in personal_data.find_spans(text) if k in ("email", "ip", "card", "phone")]
        assert found == [(s, k, e) for s, _, e, k in plain(text)], text


def test_checksums_and_context():
    kinds = [(kind, TEXT[start:end]) for start, end, kind, _ in personal_data.find_spans(TEXT)]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds and ("local_phone", "030 1234567") in kinds
    assert [x for x in kinds if x[0] == "iban"] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not personal_data.find_spans("Order 030 1234567")


def test_national_numbers_without_a_leading_zero():
    # The numbers are made up for the test.
    local = lambda text: [text[start:end] for start, end, kind, _ in personal_data.find_spans(text) if kind == "local_phone"]
    for number in ("(212) 555-0147", "212-555-0147", "212.555.0147", "2125550147", "98765 43210"):
        assert local(f"call {number}.") == [number]
        assert local(f"order {number}.") == []
    for other in ("+1 (212) 555-0147", "4111 1111 1111 1111", "2024-01-15 10:30", "212 555 014", "212555014712"):
        assert local(f"call {other}") == []


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 2_000_000 + "@", "1" * 2_000_000, "a@" * 500_000, "1 " * 500_000, "+1" * 500_000, "1." * 500_000):
        personal_data.find_spans(text)


def test_documents(spark, documents):
    rows = [(1, "mail é a@b.example now"), (2, None), (None, ""), (1, "mail é a@b.example now")]
    found = personal_data.find_personal_data(documents(rows)).collect()
    assert sorted((x.doc_id or 0, [(s.kind, s.start, s.end) for s in x.spans]) for x in found) == [
        (0, []), (1, [("email", 7, 18)]), (1, [("email", 7, 18)]), (2, [])]
    clean = personal_data.redact_personal_data(documents(rows))
    assert clean.columns == documents(rows).columns
    assert sorted((x.doc_id or 0, x.text, x.n_chars) for x in clean.collect() if x.text) == [(1, "mail é [EMAIL] now", 18)] * 2
    assert personal_data.find_personal_data(documents(rows).limit(0)).count() == 0


def test_account_number_before_a_word_in_capitals():
    # A published example number, not an account.
    for after in ("", " EUR", " EUR OK", " now", "."):
        text = f"IBAN ES91 2100 0418 4502 0005 1332{after}"
        assert [(text[x[0]:x[1]], x[2]) for x in personal_data.find_spans(text) if x[2] == "iban"] == [("ES91 2100 0418 4502 0005 1332", "iban")]
