"""Find personal data in texts: exact patterns, and a semi-Markov conditional random field for what
patterns miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers; these spans always
stay. Around other long numbers and mixed codes, the field scores whole candidate spans (their
digits, letters, blanks, length and surroundings) and chooses boundaries and kinds together, with
entities of at most ``MAX_TOKENS`` tokens; a long unbroken key is one token. It adds what the
patterns miss of their own kinds, such as phone numbers without a country code, IPv6 addresses and cards
in lists of numbers, and the kinds "account" (long numbers that are no valid card, social security numbers
and IBANs) and "secret" (keys and tokens). UUIDs and timestamps name records and times, not persons, and stay. It is trained when a job starts, on made-up sentences, within a few seconds.

NULL and empty texts hold no spans. Repeated rows are read alone.
"""

from __future__ import annotations

import ipaddress
import random
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "account", "secret"]
BASE_KINDS = KINDS[:4]
MAX_TOKENS = 12
#: Features are held for so many tokens at a time.
BLOCK_TOKENS = 2048

# The runs are possessive and begin where a run begins, so a text is read in linear time.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
GROUPS = r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?![0-9A-Za-z:])"  # what may be an IPv6 address
#: What the field looks at: numbers of 9 digits or more, also with brackets and dots, codes of 16 characters or more, and IPv6 addresses.
TRIGGER = re.compile(rf"(?<![0-9A-Za-z_:-]){GROUPS}|" r"(?<![0-9A-Za-z_-])(?:\(?[0-9](?:[\x20().-]{0,3}[0-9]){8,}+[A-Za-z0-9_-]*+|[A-Za-z0-9_-]{16,}+)")
TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
CODE = re.compile(rf"(?<![0-9A-Za-z_:-]){GROUPS}|" r"[A-Za-z0-9_-]{16,}+")
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Year, month, day, hour, minute and second, perhaps with parts of a second.
TIMESTAMP = re.compile(r"(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{0,6}")
SOCIAL = re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])")
IBAN = re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{1,4}){3,8}+(?![0-9A-Za-z])")
MIXED = re.compile(r"[A-Za-z][0-9]++[A-Za-z]")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_ipv6(word: str) -> bool:
    if ":" not in word:
        return False
    try:
        return bool(ipaddress.IPv6Address(word))
    except ValueError:
        return False


def ibans(text: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans whose check digits are those of an IBAN, with or without blanks."""
    for match in IBAN.finditer(text, begin, end):
        for last in [i for i in range(match.start(), match.end()) if text[i] == " "] + [match.end()]:
            code = text[match.start():last].replace(" ", "")
            if 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                yield match.start(), last


def emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > end and not NOT_LOCAL.match(text, begin - 1, begin):
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            end = domain.end()
            yield begin, end, "email"
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, leftmost and without overlap within a kind, by start and kind."""
    found = list(emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), match.end(), "ip"))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), match.end(), "card"))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((match.start(), match.end(), "phone"))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def tokens_of(text: str) -> list[re.Match]:
    """Words, numbers and marks. An IPv6 address, a UUID and an unbroken key of any length are one token
    each: digits stand between a key's letters, and its marks are few; joined words and lists of numbers
    are not like that."""
    tokens, at = [], 0
    for code in CODE.finditer(text):
        key = 12 * (code[0].count("-") + code[0].count("_")) < len(code[0]) and ":" not in code[0] and MIXED.search(code[0])
        if key or UUID.fullmatch(code[0]) or is_ipv6(code[0]):
            tokens += TOKEN.finditer(text, at, code.start())
            tokens.append(code)
            at = code.end()
    return tokens + list(TOKEN.finditer(text, at))


class SpanField:
    """A semi-Markov conditional random field: weights for the features of a whole span by kind, and
    for the step from one kind to the next. Kind 0 is plain text, in spans of one token."""

    labels = ["text", *KINDS]

    def __init__(self, seed: int = 7, sentences: int = 400, passes: int = 8, rate: float = 0.3):
        self.spans = np.zeros((len(self.labels), 30))
        self.steps = np.zeros((len(self.labels), len(self.labels)))
        rng = random.Random(seed)
        examples = [made_up_sentence(rng) for _ in range(sentences)]
        examples = [(tokens := tokens_of(text), self.lattice(tokens), spans) for text, spans in examples]
        squares = [np.full_like(w, 1e-6) for w in (self.spans, self.steps)]
        for _ in range(passes):
            for tokens, features, spans in examples:
                slopes = self.slopes(features, self.path(tokens, spans))
                for weights, slope, square in zip((self.spans, self.steps), slopes, squares, strict=True):
                    square += slope ** 2
                    weights += rate * slope / np.sqrt(square)

    def lattice(self, tokens: list[re.Match]) -> np.ndarray:
        """features[i, k] of the span of k + 1 tokens that begins at token i."""
        n = len(tokens)
        words = [t[0] for t in tokens]
        start = np.array([t.start() for t in tokens] + [0])
        end = np.array([t.end() for t in tokens], np.int64)
        numbers = [NOT_DIGIT.sub("", w) for w in words]
        digits = list(map(len, numbers))
        per_token = np.array([
            digits, [len(w) - d if len(w) > 1 or w.isalnum() else 0 for w, d in zip(words, digits, strict=True)],
            [w == "@" for w in words], [w == "." for w in words], [w in "()+" for w in words],
            [bool(re.search("[g-zG-Z]", w)) for w in words], [w in "\"'=:;,|" for w in words],
            [0 < d < 4 for d in digits], [d > 3 or d == 3 and number > "255" for d, number in zip(digits, numbers, strict=True)],
        ], np.int64).reshape(9, n)
        sums = np.concatenate((np.zeros((9, 1), np.int64), per_token.cumsum(axis=1)), axis=1)
        first = np.arange(n)[:, None]
        last = np.minimum(first + np.arange(MAX_TOKENS), n - 1)
        digit, letter, at, dot, mark, beyond_hex, stop, short, over = sums[:, last + 1] - sums[:, first]
        length = end[last] - start[first]
        blanks = length - (np.cumsum(end - start[:-1])[last] - (np.cumsum(end - start[:-1]) - (end - start[:-1]))[first])
        before = np.array([""] + words[:-1], object)
        quoted = np.isin(before, ['"', "'", "=", ":"])[first]
        joined_before = (np.append(True, start[1:n] > end[:-1]) | np.isin(before, ['"', "'", "=", ":", ",", "|"]))[first]
        after = np.array(words[1:] + [""], object)
        free_after = (np.append(start[1:n] > end[:-1], True) | ~np.array([w.isalnum() or w in ("@", "-", "_") for w in after], bool))[last]
        one = np.ones_like(length, bool)
        card = (letter == 0) & (digit >= 12) & (digit <= 19) & (checksums("".join(numbers), sums[0][first], sums[0][last + 1]) % 10 == 0)
        whole = np.array([w.isalnum() or len(w) > 1 for w in words], bool)[last]
        size = np.array([*digits, 0])
        area = np.where(np.array([w == "(" for w in words], bool), size[1:], size[:-1])[first]
        zero = np.array([len(w) > 1 and w[0] == "0" or w == "(" for w in words], bool)[first]
        country = np.array([False, False, *(w == "+" for w in words)], bool)[first]  # +1 stands before
        ten = (letter == 0) & (digit == 10) & (area == 3) & (size[last] == 4) & ~country
        national = (letter == 0) & (digit >= 9) & (digit <= 11) & (size[last] >= 4) & zero & (last > first)
        named = np.array([bool(UUID.fullmatch(w) or TIMESTAMP.fullmatch(w)) for w in words], bool)[first] & (first == last)
        address = np.array([is_ipv6(w) for w in words], bool)[first] & (first == last)
        social, iban = np.zeros((2, n, MAX_TOKENS), bool)
        if n:
            text, begin, stops = tokens[0].string, {t.start(): i for i, t in enumerate(tokens)}, {t.end(): i for i, t in enumerate(tokens)}
            for shape, found in ((social, (m.span() for m in SOCIAL.finditer(text, start[0], end[-1]))), (iban, ibans(text, start[0], end[-1]))):
                for a, b in found:
                    if a in begin and b in stops and stops[b] - begin[a] < MAX_TOKENS:
                        shape[begin[a], stops[b] - begin[a]] = True
        features = np.stack([
            one, digit == 0, (digit > 0) & (digit < 7), (digit >= 7) & (digit < 12), (digit >= 12) & (digit < 20), digit >= 20,
            letter == 0, (letter > 0) & (digit > 0), (length >= 16) & (blanks == 0), blanks > 0, at == 1,
            (dot == 3) & (letter == 0) & (over == 0), (mark > 0) & (letter == 0), beyond_hex == 0, quoted & one, joined_before & one, free_after & one,
            stop > 0, (first == last), card, (short > 1) & ~(ten | social | iban), digit == 16, whole, zero & one, ten, national,
            named, address, social, iban,
        ], axis=-1).astype(float)
        features[first[:, 0][:, None] + np.arange(MAX_TOKENS) >= n] = np.nan
        return features

    def path(self, tokens: list[re.Match], spans: list[Span]) -> list[tuple[int, int, int]]:
        """The given spans as (first token, tokens - 1, label), plain tokens between them."""
        begins, ends = {t.start(): i for i, t in enumerate(tokens)}, {t.end(): i for i, t in enumerate(tokens)}
        path, at = [], 0
        for begin, end, kind in sorted(spans):
            path += [(i, 0, 0) for i in range(at, begins[begin])]
            path.append((begins[begin], ends[end] - begins[begin], self.labels.index(kind)))
            at = ends[end] + 1
        return path + [(i, 0, 0) for i in range(at, len(tokens))]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each span (first token, tokens - 1) as each label; what cannot be is -inf."""
        scores = features @ self.spans.T
        scores[np.isnan(scores)] = -np.inf
        scores[:, 1:, 0] = -np.inf
        return scores

    def slopes(self, features: np.ndarray, path: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood of a path, by sums over all segmentations in both directions."""
        scores, n, k = self.scores(features), len(features), len(self.labels)
        ahead, back = np.full((n + 1, k), -np.inf), np.zeros((n + 1, k))
        enter = np.full((n + 1, k), -np.inf)  # all ways to begin a span of a label at a token
        enter[0] = self.steps[0]
        for i in range(1, n + 1):
            sizes = np.arange(min(i, MAX_TOKENS))
            ahead[i] = np.logaddexp.reduce(enter[i - 1 - sizes] + scores[i - 1 - sizes, sizes], axis=0)
            enter[i] = np.logaddexp.reduce(ahead[i][:, None] + self.steps, axis=0)
        leave = np.zeros((n + 1, k))
        for i in range(n - 1, -1, -1):
            sizes = np.arange(min(n - i, MAX_TOKENS))
            leave[i] = np.logaddexp.reduce(scores[i, sizes] + back[i + 1 + sizes], axis=0)
            back[i] = np.logaddexp.reduce(self.steps + leave[i], axis=1)
        total = np.logaddexp.reduce(ahead[n])
        ends = np.minimum(np.arange(n)[:, None] + np.arange(1, MAX_TOKENS + 1), n)
        likely = np.exp(enter[:n, None] + scores + back[ends] - total)
        of_spans = -np.einsum("ijk,ijf->kf", likely, np.nan_to_num(features))
        of_steps = -np.exp(ahead[1:n, :, None] + self.steps + leave[1:n, None] - total).sum(axis=0)
        of_steps[0] -= np.exp(self.steps[0] + leave[0] - total)
        before = 0
        for first, size, label in path:
            of_spans[label] += features[first, size]
            of_steps[before, label] += 1
            before = label
        return of_spans - 0.002 * self.spans, of_steps - 0.002 * self.steps

    def find(self, text: str) -> list[Span]:
        """The best segmentation's entities."""
        tokens = tokens_of(text)
        n, k = len(tokens), len(self.labels)
        enter, came, source = np.full((n + 1, k), -np.inf), np.zeros((n + 1, k), np.int8), np.zeros((n + 1, k), np.int8)
        enter[0], best = self.steps[0], np.zeros(k)
        scores, begin = np.zeros((0, MAX_TOKENS, k)), 0  # scores of the spans from token begin on
        for i in range(1, n + 1):
            if i > begin + len(scores):
                # a block sees the two tokens before it, and all that its last spans reach and touch
                before = min(i - 1, 2)
                block = self.lattice(tokens[i - 1 - before:i + BLOCK_TOKENS + MAX_TOKENS])
                scores = np.concatenate((scores[-MAX_TOKENS:], self.scores(block[before:before + BLOCK_TOKENS])))
                begin = max(i - 1 - MAX_TOKENS, 0)
            sizes = np.arange(min(i, MAX_TOKENS))
            ways = enter[i - 1 - sizes] + scores[i - 1 - sizes - begin, sizes]
            came[i] = ways.argmax(axis=0)
            best = ways.max(axis=0)
            steps = best[:, None] + self.steps
            source[i], enter[i] = steps.argmax(axis=0), steps.max(axis=0)
        found, i = [], n
        label = int(best.argmax()) if n else 0
        while i > 0:
            first = i - 1 - int(came[i][label])
            if label:
                found.append((tokens[first].start(), tokens[i - 1].end(), self.labels[label]))
            label, i = int(source[first][label]), first
        return found[::-1]


def checksums(digits: str, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Luhn sums of the digits from first to last, end exclusive."""
    values = np.frombuffer(digits.encode(), np.uint8).astype(np.int64) - 48
    both = np.array([values, 2 * values - 9 * (values > 4)])
    odd = np.arange(len(values)) % 2
    sums = np.zeros((2, len(values) + 1), np.int64)  # with the odd places doubled, and with the even ones
    sums[:, 1:] = np.cumsum([both[odd, np.arange(len(values))], both[1 - odd, np.arange(len(values))]], axis=1)
    return sums[(last + 1) % 2, last] - sums[(last + 1) % 2, first]


def made_up_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up sentence of random words with made-up personal data in it."""
    word = lambda: "".join(rng.choices("etaoinsrhldcumfpgwyb", k=rng.randint(1, 11)))
    digits = lambda n: "".join(rng.choices("0123456789", k=n))

    def long_number(valid: bool, size: int, mark: str) -> str:
        number = digits(size - 1)
        number += rng.choice([d for d in "0123456789" if passes_luhn(number + d) == valid])
        return mark.join(re.findall(".{1,4}", number))

    def iban() -> str:
        country, account = rng.choice(["DE", "GB", "FR", "NL", "ES"]), rng.choice(["", "", "ABCD", "WXYZ"]) + digits(rng.randint(12, 20))
        check = 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97
        return rng.choice(["", " "]).join(re.findall(".{1,4}", f"{country}{check:02}{account}"))

    def ipv6() -> str:
        groups = [f"{rng.getrandbits(16):x}" for _ in range(8)]
        return ":".join(groups) if rng.random() < 0.5 else f"{':'.join(groups[:rng.randint(1, 3)])}::{':'.join(groups[-rng.randint(2, 4):])}"

    makers = {
        "email": lambda: f"{word()}.{digits(2)}@{word()}.{rng.choice(['com', 'org', 'net'])}",
        "ip": lambda: ipv6() if rng.random() < 0.5 else ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "phone": lambda: rng.choice([
            f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
            rng.choice("-. ").join((digits(3), digits(3), digits(4))), f"(0{digits(2)}) {digits(4)} {digits(4)}", f"0{digits(3)} {digits(6)}"]),
        "card": lambda: long_number(True, 16, ""),
        "account": lambda: rng.choice([
            iban, iban, lambda: f"{digits(3)}-{digits(2)}-{digits(4)}",
            *[lambda: long_number(False, rng.randint(12, 19), rng.choice(["", "", "", "", " "]))] * 3])(),
        "secret": lambda: "".join(rng.choices(rng.choice(["0123456789abcdef", "0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJK"]), k=rng.randint(20, 44))),
    }
    plain = [word, word, word, word, lambda: word().upper() + "!!", lambda: digits(rng.randint(1, 8)), lambda: f"{digits(1)}.{digits(1)}.",
             lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", lambda: word() + word() + word() + word(),
             lambda: f"{word()}-{word()}-{word()}", lambda: rng.choice(",|=:"),
             lambda: rng.choice("123456789") + digits(rng.randint(8, 10)), lambda: str(uuid.UUID(int=rng.getrandbits(128))),
             lambda: f"20{digits(2)}0{rng.randint(1, 9)}{rng.randint(10, 28)}{rng.randint(10, 23)}{rng.randint(10, 59)}{rng.randint(10, 59)}{digits(rng.choice([0, 0, 3, 6]))}",
             lambda: " ".join(f"{rng.randint(1, 999)}.{digits(2)}" for _ in range(rng.randint(2, 5))),
             lambda: ".".join((str(rng.randint(1, 999)), *(digits(3) for _ in range(rng.randint(2, 3))))),
             lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)} {rng.randint(10, 23)}:{rng.randint(10, 59)}",
             lambda: " ".join(digits(rng.randint(1, 3)) for _ in range(rng.randint(3, 12))),
             lambda: " ".join(f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}" for _ in range(rng.randint(2, 3)))]
    text, spans = "", []
    for _ in range(rng.randint(3, 9)):
        if rng.random() < 0.08:
            mark, between = rng.choice([("", " "), ("", "-"), (" ", " "), ("-", " "), ("-", "-")])
            for _ in range(rng.randint(2, 6)):
                valid = mark != "" or rng.random() < 0.5
                value = long_number(valid, 16, mark)
                spans.append((len(text), len(text) + len(value), "card" if valid else "account"))
                text += value + between
            text = text[:-1] + " "
        elif rng.random() < 0.35:
            kind = rng.choice([*makers, "phone", "phone", "secret", "account", "account"])
            value = makers[kind]()
            if kind == "secret" and value.isalpha():
                continue
            lead, tail = ('token = "', '"') if kind == "secret" and rng.random() < 0.5 else ("", rng.choice(["", "", ".", ",", "###"]))
            spans.append((len(text) + len(lead), len(text) + len(lead) + len(value), kind))
            text += lead + value + tail + " "
        else:
            text += rng.choice(plain)() + " "
    return text, spans


def added_spans(field: SpanField, text: str, before: int = 40, after: int = 24) -> Iterator[Span]:
    """What the field finds in a text without pattern spans."""
    done = 0
    for match in TRIGGER.finditer(text):
        begin, end = match.span()
        if not any(map(str.isdigit, match[0])):
            continue
        left, right = max(0, begin - before), min(len(text), end + after)
        while begin > left > 0 and not text[left - 1].isspace():
            left += 1
        while end < right < len(text) and not text[right].isspace():
            right -= 1
        for first, last, kind in field.find(text[left:right]):
            first, last = first + left, last + left
            if first < end and last > begin and first >= done:
                if kind in ("card", "account") and not any(map(str.isalpha, text[first:last])):
                    digits = NOT_DIGIT.sub("", text[first:last])
                    kind = "card" if 12 <= len(digits) <= 19 and passes_luhn(digits) else "account"
                yield first, last, kind
                done = last


def all_spans(field: SpanField, text: str) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and these with those that the field adds between them."""
    base = pattern_spans(text)
    added: list[Span] = []
    at = 0
    for begin, end, _ in [*base, (len(text), len(text), "")]:
        if begin > at:
            added += ((first + at, last + at, kind) for first, last, kind in added_spans(field, text[at:begin]))
        at = max(at, end)
    return base, in_order(base + added)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (first, last, kind), in code points, end exclusive."""
    field = docs.sparkSession.sparkContext.broadcast(SpanField())

    @F.pandas_udf("base_spans array<struct<first:int,last:int,kind:string>>, spans array<struct<first:int,last:int,kind:string>>")
    def spans_in(texts: pd.Series) -> pd.DataFrame:
        shape = lambda spans: [{"first": a, "last": b, "kind": kind} for a, b, kind in spans]
        found = [all_spans(field.value, t or "") for t in texts]
        return pd.DataFrame({"base_spans": [shape(a) for a, _ in found], "spans": [shape(b) for _, b in found]}, dtype=object)

    kept = [c for c in docs.columns if c not in ("base_spans", "spans", "_found")]
    return docs.withColumn("_found", spans_in(text)).select(*(F.col(f"`{c}`") for c in kept), "_found.base_spans", "_found.spans")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets; other texts stay as they are."""
    field = docs.sparkSession.sparkContext.broadcast(SpanField())

    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        def clean(value: str | None) -> str | None:
            if not value:
                return value
            parts, at = [], 0
            for first, last, kind in all_spans(field.value, value)[1]:
                if first >= at:
                    parts += [value[at:first], f"<{kind}>"]
                at = max(at, last)
            return "".join(parts) + value[at:]
        return texts.map(clean)

    return docs.withColumn(text, without(text))


def listed(spans: str) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and all spans."""
    found = find(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed("base_spans"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
