"""Fill-in-the-middle examples against a plain version that works on whole texts."""

import hashlib
import re

from chargeflow.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, units string"


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Made-up texts; some hold the marks themselves, or parts of them.
TEXTS = [None, "", "a", "1", "<P>", "x <M> y", "<S", "P> one <", "two words", "Zürich 東京 \U0001f600 ok\n", "\x00\t", "ſK K",
         "ab " * 70_000, "z" * 200_000 + " end", "\n".join("line %d" % i for i in range(900))]


def test_examples_equal_the_plain_version(spark, scratch):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(150)] + [(None, "no id here", "x"), (3, "again", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    made = fim.fill_in_middle(fim.write_frames(docs, scratch + "/frames"))
    found = made.withColumn("digest", fim.digests(made.output, made.form)).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    key = lambda row: (row[0] is None, row)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, b"".join(fim.unpack(r.output)).decode(),
            r.digest.output_sha256, r.digest.restored_sha256) for r in found]
    want = [(i, *expected(i, t), sha(expected(i, t)[-1]), sha(t or "")) for i, t, _ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_frames_are_cut_at_units_and_read_on_their_own():
    text = "one two three, four; five" * 9
    units, chars, frames = fim.to_frames(text, frame_chars=10)
    assert len(frames) > 9 and units[-1] == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
    for k, frame in enumerate(frames):
        assert b"".join(fim.unpack(frame)).decode() == text[chars[k]:chars[k + 1]]
    for cuts in ([0, 0], [0, units[-1]], [5, 6], [units[3], units[7]], [units[-1], units[-1]]):
        parts, places = fim.split_at(cuts, units, chars, frames)
        joined = [b"".join(b"".join(fim.unpack(f)) for f in part).decode() for part in parts]
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert joined == ["".join(tokens[a:b]) for a, b in zip([0, *cuts], [*cuts, None])]
        assert places == [len("".join(tokens[:c])) for c in cuts]


def test_empty_table(spark, scratch):
    made = fim.fill_in_middle(fim.write_frames(spark.createDataFrame([], "doc_id long, text string"), scratch + "/none"))
    assert made.count() == 0
