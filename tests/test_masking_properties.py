"""Property: on arbitrary text around planted values, detection, contexts and masking equal the
plain-Python reading, and a text with no detection comes back unchanged."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leakaudit.operators import detection as det
from leakaudit.operators.rules import load_rules, starter_rules
from tests import brute

# made-up values of several kinds, assembled at run time
VALUES = [
    "jane.roe" + "@" + "example.org",
    "123-45-" + "6789",
    "10.0." + "12.7",
    "4111" + "1111" + "1111" + "1111",
    "+1 (555) 010-" + "4477",
    "AKIA" + "Q7" * 8,
    "GB82" + "WEST" + "1234" + "5698" + "7654" + "32",
    'token = "' + "Zq8Lm2Np4Rs6Tv8Xw0Yb" + '"',
]
FILLER = st.text(alphabet=st.sampled_from(list("abc XYZ 09.-_\n\r\t\"=:😀é")), max_size=12)
SEGMENT = st.one_of(FILLER, st.sampled_from(VALUES))
TEXTS = st.lists(st.lists(SEGMENT, min_size=1, max_size=8).map("".join), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(TEXTS)
def test_masking_equals_plain_reading(spark, texts):
    rules = load_rules(starter_rules(spark))
    plain_rules = [dict(rule=r.rule, pattern=r.pattern, validator=r.validator) for r in rules]
    df = spark.createDataFrame([(f"b{i}", t) for i, t in enumerate(texts)], "blob_id string, text string")
    got = sorted((d.blob_id, d.rule, d.start, d.length, d.line_num, d.context)
                 for d in det.detect(df, rules, context=True).collect())
    masked = {r.blob_id: (r.masked_text, r.regions) for r in det.obfuscated_texts(df, rules).collect()}
    want = []
    for i, text in enumerate(texts):
        blob = f"b{i}"
        found = brute.detect_text(blob, text, plain_rules)
        regs = brute.regions(found)
        want += [(blob, d["rule"], d["start"], d["length"], d["line_num"], brute.context(text, brute.hidden(text, found), d["start"]))
                 for d in found]
        assert masked[blob] == (brute.mask_range(text, regs, 0, len(text)), len(regs))
        if not found:
            assert masked[blob][0] == text
    assert got == sorted(want)
