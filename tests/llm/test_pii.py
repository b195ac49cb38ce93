"""Personal data against a plain reading of the pattern rules, and discovery by context."""

import random
import re

from chargeflow.llm.pii import PATTERNS, find_personal_data, mask_personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, spans string"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def keeps(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(rule, text or "") if keeps(k, m[0])] for k, rule in RULES.items()}


def test_base_spans_equal_the_rules_read_plainly(spark):
    # Made-up identifiers and random mixtures of the characters that the rules are about.
    rng = random.Random(5)
    texts = [None, "", "é😀 a.b@c.de_x@y.zz, 1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111 +1 (386) 555-8773 5",
             "a@b a@b. @c.de x@-.-", "+1+12345678 +1 234 567 8-", "0004111111111111111 4111-1111-1111-1111-", "a" * 50_000 + "@x.yz"]
    texts += ["".join(rng.choices("ab1111..@@++-- ()\n_é444", k=60)) for _ in range(400)]
    texts += [" ".join(str(rng.randrange(10**15, 10**19)) for _ in range(20)) for _ in range(10)]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)
    for row in find_personal_data(rows).collect():
        found = {k: [(s.start, s.end) for s in row[k]] for k in PATTERNS}
        assert found == expected(texts[row.doc_id]), texts[row.doc_id]


def test_a_cue_learned_from_seeds_finds_unknown_identifiers(spark):
    # Made-up contacts: the handle fits no fixed pattern, but stands where addresses stand.
    texts = [f"Please write to user{i}@mail.example for help." for i in range(1000, 1009)]
    texts += ["Please write to helpdesk_7741 for help.", "Built in 2024 with part x9921."]
    found = {r.doc_id: r.other for r in find_personal_data(
        spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [s.value for s in found[9]] == ["helpdesk_7741"]
    assert not found[10] and not any(found[i] for i in range(9))


def test_every_kind_of_sure_find_teaches_its_cue(spark):
    # Made-up addresses and numbers, none of them with four digits in one unbroken value but the cards.
    known = {"email: ": ["ann@mail.example", "bo@mail.example", "cy@mail.example"],
             "phone: ": ["+1 (386) 555-8773", "+1 (386) 555-8774", "+1 (386) 555-8775"],
             "host: ": ["10.0.0.1", "10.0.0.2", "10.0.0.3"],
             "card: ": ["4111 1111 1111 1111", "5500 0000 0000 0004", "6011 0000 0000 0004"]}
    texts = [f"({cue}{value})" for cue, values in known.items() for value in values]
    unknown = [f"({cue}desk_7741)" for cue in known] + ["(part: x_9921)"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts + unknown)], SCHEMA)
    found = {r.doc_id: [s.value for s in r.other] for r in find_personal_data(rows).collect()}
    assert [found[i] for i in range(len(texts), len(found))] == [["desk_7741"]] * 4 + [[]]
    assert not any(found[i] for i in range(len(texts)))


def test_masking_keeps_rows_and_columns(spark):
    # Made-up address, twice in equal rows.
    rows = [(1, "é to a@b.example, 10.0.0.1.", "x"), (1, "é to a@b.example, 10.0.0.1.", "x"), (2, None, None), (3, "none", "y")]
    masked = mask_personal_data(spark.createDataFrame(rows, SCHEMA))
    assert masked.columns == ["doc_id", "text", "spans"]
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(
        [(1, "é to [EMAIL], [IP].", "x")] * 2 + [(2, None, None), (3, "none", "y")], key=str)
    assert mask_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
