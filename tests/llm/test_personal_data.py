import random
import re
import uuid

import pytest

from farebox.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and pd_.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), m.end(), kind))
    return pd_.in_order(found)


@pytest.fixture(scope="module")
def field():
    return pd_.SpanField()


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(11)
    for alphabet in ("01259. ", "1234 -", "ab1.@%- ", "+12 ().-", "a1@.+ -é\n"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 45)))
            assert pd_.pattern_spans(text) == plain_spans(text), text


def test_field_finds_made_up_entities(field):
    # made-up sentences that the field was not trained on
    rng = random.Random(101)
    hits = total = extra = 0
    for _ in range(200):
        text, spans = pd_.made_up_sentence(rng)
        wanted = {s for s in spans if s[2] in ("account", "secret")}
        got = {s for s in field.find(text) if s[2] in ("account", "secret")}
        hits, total, extra = hits + len(wanted & got), total + len(wanted), extra + len(got - wanted)
    assert hits >= 0.85 * total and extra <= 0.15 * total


def test_long_lists_and_long_keys_are_read_whole(field):
    # made-up card numbers and a made-up token
    rng = random.Random(3)

    def card():
        number = "".join(rng.choices("0123456789", k=15))
        return next(number + d for d in "0123456789" if pd_.passes_luhn(number + d))

    for between in " -":
        for mark in ("", "-"):
            numbers = [mark.join(re.findall("....", card())) for _ in range(1500)]
            text = f"cards {between.join(numbers)} end"
            size = len(numbers[0])
            assert pd_.all_spans(field, text)[1] == [(i, i + size, "card") for i in range(6, len(text) - 4, size + 1)]
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-", k=400)) + "x"
    assert (4, 4 + len(key), "secret") in pd_.all_spans(field, f"see {key}.aB3dE5gH7jK9mN1pQ3")[1]
    slug = "how-to-bake-a-cake-in-2024-with-seven-simple-steps-" * 4
    assert not pd_.all_spans(field, f"see {slug}end")[1]


def test_addresses_and_accounts_are_found_and_names_of_records_stay(field):
    # made-up or published sample numbers
    for kind, value in (("ip", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"), ("ip", "2001:db8::ff00:42:8329"), ("account", "078-05-1120"),
                        ("account", "DE89 3704 0044 0532 0130 00"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "DE89370400440532013000")):
        for text in (f"see {value} today", value, f"from {value}, then", f'"{value}"'):
            begin = text.index(value)
            assert pd_.all_spans(field, text)[1] == [(begin, begin + len(value), kind)], text
    rng = random.Random(5)
    for _ in range(200):
        for text in (f"the row {uuid.UUID(int=rng.getrandbits(128))} is", f"run 2025{rng.randint(10, 12)}1510{rng.randint(10, 59)}{rng.randint(10, 59)}{rng.choice(['', '123'])} ended"):
            base, spans = pd_.all_spans(field, text)  # a tenth has the check digit of a card, which the patterns report
            assert spans == base, text
    assert not pd_.all_spans(field, "std::vector a::b::c 10:30:00 12:30:45:99 2025-01-15T10:30:00Z")[1]


def test_phones_without_a_country_code_are_found(field):
    # made-up phone and card numbers
    for phone in ("(017) 555-7713", "017.555.7713", "017-555-7713", "(212) 555-0199", "212.555.0199"):
        for text in (f"call {phone} today", f"{phone}", f"my number is {phone}, thanks", f"4111111111111111 {phone} and more"):
            begin = text.index(phone)
            assert (begin, begin + len(phone), "phone") in pd_.all_spans(field, text)[1], text
    for text in ("paid 12.50 13.75 14.00 in all", "at 1704067200 it began", "on 2025-01-15 10:30 and 2025-01-16 11:45", "about 12.345.678.901 people"):
        assert not pd_.all_spans(field, text)[1], text


def test_base_spans_stay_and_odd_rows_pass(spark, field):
    # made-up personal data
    key = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
    texts = [None, "", f'call +1 (017) 555-7713 or a.b@c.org, token = "{key}" and 4111111111111111 .', "plain words only 4.0 2025",
             "9" * 100_000, "a" * 100_000 + "@", "@" * 20_000, "4111111111111111 " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").coalesce(1)
    out = {r.doc_id: r for r in pd_.find(docs).collect()}
    assert [s.kind for s in out[2].spans] == ["phone", "email", "secret", "card"]
    assert texts[2][out[2].spans[2].first:out[2].spans[2].last] == key
    assert not out[0].spans and not out[1].spans and not out[3].spans and len(out[7].base_spans) == len(plain_spans(texts[7]))
    clean = {r.doc_id: r.text for r in pd_.redact(docs).collect()}
    assert clean[2] == 'call <phone> or <email>, token = "<secret>" and <card> .' and clean[0] is None and clean[3] == texts[3]
    assert pd_.find(docs.limit(0)).count() == 0
