"""The test-record rule on generated contact fields, against a plain-Python statement of it.

All names, phones, emails and keys here are generated for the test.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.operators import cleaning
from leadlens.sources.tables import LEAD_SCHEMA

PIECES = ["test", "TeSt", "web visitor", "Web Visitor ", " web visitor", "eval-", "EVAL-", "audit", "Audit",
          "test-", "post", "POSTHC", "pos", "@test.com", "@TEST.COM", "@test.com.mx", "+", "1", "12", "123",
          "1234", "\n", " ", "é", "İ", "ana", "lead", "+52", "0", "-", ".", "@"]

text = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=4).map("".join))


def python_rule_drops(name, phone, email, key) -> bool:
    """True when the row is dropped: some test is true or a needed field is missing."""
    phone_l = (phone or "").lower()
    tests = [
        any(phone_l.startswith(p) for p in ("eval-", "audit", "test-", "post", "posthc")),
        None if name is None else ("test" in name.lower() or name.lower().startswith("web visitor")),
        (email or "").lower().endswith("@test.com"),
        None if key is None else re.fullmatch(r"\+?[0-9]{1,3}", key) is not None,
        name is None and phone is None and email is None,
    ]
    if any(t is True for t in tests):
        return True
    return any(t is None for t in tests)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(text, text, text, text), min_size=1, max_size=40))
def test_exclusion_matches_the_rule(spark, rows):
    names = [f.name for f in LEAD_SCHEMA.fields]
    data = []
    for i, (name, phone, email, key) in enumerate(rows):
        row = dict.fromkeys(names)
        row.update(lead_id=i, customer_name=name, customer_phone=phone, customer_email=email, contact_key=key)
        data.append(tuple(row[n] for n in names))
    df = spark.createDataFrame(data, LEAD_SCHEMA)
    kept = {r.lead_id for r in cleaning.exclude_test_records(df).select("lead_id").collect()}
    expected = {i for i, (name, phone, email, key) in enumerate(rows) if not python_rule_drops(name, phone, email, key)}
    assert kept == expected
    quarantined = {r.lead_id for r in cleaning.test_record_quarantine(df).select("lead_id").collect()}
    assert quarantined == set(range(len(rows))) - expected
