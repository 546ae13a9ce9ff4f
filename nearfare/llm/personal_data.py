"""Find personal data and credentials in texts.

E-mail and IP addresses, card and phone numbers follow fixed rules. Beyond them, loose
patterns propose spans that may be credentials, identity numbers, national phone numbers or
IPv6 addresses, and boosted trees judge each by its format and the words before it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from ipaddress import IPv6Address

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearfare.llm.boosting import Trees, fit_trees

KINDS = ("email", "ip", "card", "phone", "secret", "identity", "local_phone", "ipv6")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits: what fails at its first digit fails at the others.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Loose proposals; where a pattern has a group, the group is the span.
_PROPOSALS = (
    ("secret", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")),
    ("secret", re.compile(r"""(?:token|secret|password|passwd|pwd|api.?key|access.?key|credential)["']?\s{0,4}(?:[:=]|is\b)\s{0,4}["']?([^\s"'<>,;]{6,})""", re.I)),
    ("identity", re.compile(r"(?<![0-9-])[0-9]{2,4}-[0-9]{2}-[0-9]{2,4}(?![0-9-])")),
    ("local_phone", re.compile(r"(?<![0-9+(.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9]|[.-][0-9])")),
    ("ipv6", re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])")),
)
#: How well-known services begin their keys.
_KEY_FORMAT = re.compile(r"AKIA[0-9A-Z]{16}$|gh[opsu]_[A-Za-z0-9]{36}|sk[-_](?:live|test|proj)?[-_]?[A-Za-z0-9]{20}|xox[abp]-[0-9]|AIza[A-Za-z0-9_-]{35}$")
_CREDENTIAL = re.compile(r"(?:token|secret|password|passwd|pwd|api.?key|access.?key|credential|bearer)\W{0,6}(?:is\W{1,3})?$", re.I)
_IDENTITY = re.compile(r"(?:ssn|social security|tax id|national id|passport|identity)\W{0,6}(?:no|number|is)?\W{0,4}$", re.I)
_CALL = re.compile(r"\b(?:call|phone|tel|telephone|mobile|cell|fax|ring|text|reach (?:me|us))\W{0,3}(?:at|on|is|no|number)?\W{0,4}$", re.I)
_REFERENCE = re.compile(r"\b(?:order|part|invoice|isbn|item|serial|version|ref|case|id|no|number)\W{0,4}$", re.I)


def fixed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """``(begin, end, kind)`` of addresses and numbers: leftmost matches that don't overlap within a kind."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            free = domain.end()
            yield begin, free, "email"
        at = text.find("@", max(free, at + 1))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part := number.lstrip("0")) <= 3 and int(part or 0) <= 255 for number in m[0].split(".")):
            yield m.start(), m.end(), "ip"
    for m in _CARD.finditer(text):
        digits = [int(c) for c in m[0] if c not in " -"] if m.end() - m.start() < 40 else []
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield m.start(), m.end(), "card"
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.start(), m.end(), "phone"


def _luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def proposals(text: str) -> list[tuple[int, int, str]]:
    """Spans that may be personal data of the kinds without a fixed rule; they may overlap each other."""
    found = {(*m.span(m.re.groups), kind) for kind, pattern in _PROPOSALS for m in pattern.finditer(text)}
    return sorted(x for x in found if x[2] != "ipv6" or _is_ipv6(text[x[0] : x[1]]))


def _is_ipv6(span: str) -> bool:
    try:
        return bool(IPv6Address(span))
    except ValueError:
        return False


def describe(text: str, begin: int, end: int, kind: str) -> list[float]:
    """Kind, format and context of a proposed span."""
    span, before = text[begin:end], text[max(0, begin - 32) : begin]
    size, counts = len(span), Counter(span[:256])
    seen = sum(counts.values())
    classes = [str.isdigit, str.isupper, str.islower]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span[:256], span[1:257], strict=False))
    return [
        min(size, 256),
        *(sum(n for c, n in counts.items() if is_class(c)) / seen for is_class in classes),
        sum(n for c, n in counts.items() if c in "0123456789abcdefABCDEF") / seen,
        sum(n for c, n in counts.items() if c in "-_/+") / seen,
        -sum(n / seen * np.log2(n / seen) for n in counts.values()),
        changes / seen,
        float(bool(_CREDENTIAL.search(before))),
        float(bool(_IDENTITY.search(before))),
        float(before.endswith(('"', "'", "=", ":"))),
        float(before.endswith(("/", ".", "#", "@"))),
        float(bool(_KEY_FORMAT.match(span))),
        float(bool(_CALL.search(before))),
        float(bool(_REFERENCE.search(before))),
        float(span.startswith("(")),
        sum(a.isupper() and b.islower() or a.islower() and b.isupper() for a, b in zip(span[:256], span[1:257], strict=False)) / seen,
        *(float(kind == other) for other in KINDS[4:]),
    ]


def made_up_examples(seed: int, sets: int) -> list[tuple[str, str, str, int]]:
    """``(kind, words before, span, 1 if personal)``: random codes and numbers after words that do or don't announce them. None is real."""
    random = np.random.default_rng(seed)

    def code(alphabet: str, low: int, high: int) -> str:
        return "".join(random.choice(list(alphabet), random.integers(low, high)))

    small, digits, hexes = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"
    letters = small + small.upper()
    announce = ['token = "', "api_key: ", "password=", "secret: '", "Bearer ", "access-key ", 'credential = "', "password is "]
    plain = ["see ", "in the ", "commit ", "file ", "https://a.example/", "part ", "sha256 ", 'name = "', "on ", "id: "]
    calls = ["call ", "phone: ", "tel. ", "reach me at ", "mobile ", "fax: ", "phone number is "]
    references = ["order ", "part no. ", "invoice ", "ISBN ", "item ", "serial number ", "id: ", "ref "]
    people = ["SSN ", "social security number ", "tax id: ", "identity no. "]
    rows = []
    for _ in range(sets):
        number = "-".join(code(digits, n, n + 1) for n in (3, 2, 4))
        date = f"{random.integers(1900, 2100)}-{random.integers(10, 13)}-{random.integers(10, 29)}"
        slug = "-".join(code(small, 3, 9) for _ in range(4)) + str(random.integers(0, 99))
        area, rest = code(digits, 3, 4), f"{code(digits, 3, 4)}-{code(digits, 4, 5)}"
        key = random.choice(["AKIA" + code(small.upper() + digits, 16, 17), "ghp_" + code(letters + digits, 36, 37), "sk_live_" + code(letters + digits, 24, 25)])
        short = code(small, 4, 9) + code(digits, 1, 5) + code(small, 0, 4)
        groups = ":".join(code(hexes, 1, 5) for _ in range(8))
        brief = f"{code(hexes, 4, 5)}:{code(hexes, 1, 5)}::{code(digits, 1, 4)}"
        rows += [
            ("secret", random.choice(announce), code(hexes, 20, 65), 1), ("secret", random.choice(announce), code(letters + digits, 16, 50), 1),
            ("secret", random.choice(announce), code(letters, 16, 40), 1), ("secret", random.choice(announce), short, 1),
            ("secret", random.choice([*announce, *plain]), key, 1), ("identity", random.choice(people), number, 1),
            ("local_phone", random.choice([*calls, *plain[:2]]), f"({area}) {rest}", 1), ("local_phone", random.choice(calls), f"{area}-{rest}", 1),
            ("ipv6", random.choice(["from ", "host ", "at ", "ip: "]), random.choice([groups, brief]), 1),
            ("secret", random.choice(plain), code(hexes, 20, 65), 0), ("secret", random.choice(plain), slug, 0), ("secret", random.choice(announce), slug, 0),
            ("secret", random.choice(plain), code(digits, 16, 22), 0), ("secret", random.choice(announce), code(small, 6, 13), 0),
            ("secret", random.choice(plain), code(small, 16, 40), 0), ("secret", random.choice(plain), code(small, 16, 40).capitalize(), 0),
            ("secret", random.choice(plain), code(small, 16, 40).upper(), 0), ("secret", random.choice(plain), "-" * random.integers(16, 90), 0),
            ("identity", random.choice(plain), date, 0), ("identity", random.choice(plain), number, 0),
            ("local_phone", random.choice(references), f"{area}-{rest}", 0), ("local_phone", random.choice(plain), f"{area} {rest.replace('-', ' ')}", 0),
            ("ipv6", random.choice(["std ", "in ", "use "]), f"{code('abcdef', 2, 5)}::{code('abcdef', 2, 5)}", 0),
        ]
    return rows


@lru_cache(maxsize=1)
def proposal_model(seed: int = 5) -> tuple[Trees, dict[str, float]]:
    """Trees fitted on made-up examples, and per kind the threshold above which no held-out harmless one lies."""
    examples = made_up_examples(seed, 600)
    table = np.array([describe(f"said {before}{span} and", 5 + len(before), 5 + len(before) + len(span), kind) for kind, before, span, _ in examples])
    kinds, truth = np.array([x[0] for x in examples]), np.array([x[3] for x in examples])
    held = np.arange(len(table)) // (len(table) // 600) % 3 == 0  # every third set of examples
    trees = fit_trees(table[~held], truth[~held])
    return trees, {kind: max(0.5, float(trees.chances(table[held & (truth == 0) & (kinds == kind)]).max())) for kind in KINDS[4:]}


def personal_data(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, an array of ``kind, begin, end`` by begin, then kind.

    Positions are in code points, the end exclusive. Fixed spans are always there; a proposed
    span is added when the trees' chance exceeds its kind's threshold and it overlaps no other.
    Null and empty texts have no spans. Further columns are ignored.
    """
    trees, thresholds = proposal_model()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, proposed = [], []
            for i, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                found.append(list(fixed_spans(text)))
                proposed += [(i, *span, describe(text, *span)) for span in proposals(text)]
            if proposed:
                chances = trees.chances(np.array([p[-1] for p in proposed]))
                order = np.argsort(-chances, kind="stable")
                for i, begin, end, kind, _ in (proposed[at] for at in order if chances[at] > thresholds[proposed[at][3]]):
                    if all(end <= b or begin >= e for b, e, _ in found[i]):
                        found[i].append((begin, end, kind))
            rows = [[{"kind": k, "begin": b, "end": e} for b, e, k in sorted(own, key=lambda s: (s[0], KINDS.index(s[2])))] for own in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind: string, begin: long, end: long>>")
