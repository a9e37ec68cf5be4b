"""A small lead table built by the tests, aimed at the rules' edges.

Reporting day 2026-03-15 in America/Cancun (UTC-5): local midnight is 05:00
UTC. Names, phones and emails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from leadlens.sources.tables import LEAD_SCHEMA

AS_OF = dt.date(2026, 3, 15)
UTC = dt.timezone.utc


def at(month: int, day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute, second, tzinfo=UTC)


BASE = {
    "customer_name": "Ana",
    "customer_phone": "+15550100",
    "customer_email": None,
    "contact_key": "+15550100",
    "source": "meta_ad",
    "first_contact_at": at(3, 15, 15),
    "disposition": None,
    "was_handed_off": False,
    "ai_handled": True,
    "conversation_count": 1,
    "outbound_call_count": 0,
    "odoo_lead_id": None,
    "odoo_stage": None,
    "odoo_probability": None,
    "odoo_won": False,
    "odoo_salesperson": None,
}

OVERRIDES = {
    1: {"customer_phone": "EVAL-1"},
    2: {"customer_phone": "Postal9"},
    3: {"customer_name": "Ana Testa"},
    4: {"customer_name": "web visitor 7"},
    5: {"customer_email": "a@TEST.com"},
    6: {"contact_key": "+52"},
    7: {"customer_name": None, "customer_phone": None},
    8: {"customer_name": None},
    9: {"contact_key": None},
    10: {"customer_phone": None, "customer_email": "a@test.com.mx", "contact_key": "1234", "odoo_probability": 49.6},
    11: {"first_contact_at": at(3, 15, 5), "was_handed_off": True, "outbound_call_count": 2, "odoo_probability": 70.0},
    12: {"first_contact_at": at(3, 15, 4, 59, 59), "disposition": "no_answer", "outbound_call_count": 3,
         "odoo_probability": 96.0},
    13: {"first_contact_at": at(3, 14, 12), "source": None, "was_handed_off": None, "ai_handled": None,
         "outbound_call_count": None, "conversation_count": None},
    14: {"first_contact_at": at(3, 9, 5), "source": "organic", "disposition": "won", "was_handed_off": True,
         "odoo_won": True},
    15: {"first_contact_at": at(3, 9, 4, 59, 59), "disposition": "duplicate"},
    16: {"first_contact_at": at(3, 1, 4, 59, 59), "was_handed_off": True, "outbound_call_count": 1,
         "last_activity_at": None},
    17: {"first_contact_at": at(2, 23, 5), "disposition": "spam", "source": ""},
    18: {"first_contact_at": at(2, 15, 18), "disposition": "lost", "odoo_probability": 50.0},
    19: {"first_contact_at": at(2, 1, 4, 59, 59), "source": "organic"},
    20: {"first_contact_at": at(3, 16, 12)},
    21: {"first_contact_at": None, "was_handed_off": True, "last_activity_at": at(3, 15, 20)},
    22: {"contact_key": "123\n"},
    23: {"odoo_probability": 0.0},
}

KEPT = list(range(10, 24))


def rows() -> list[dict]:
    out = []
    for lead_id, over in OVERRIDES.items():
        row = {**BASE, **over, "lead_id": lead_id}
        if "last_activity_at" not in over:
            row["last_activity_at"] = row["first_contact_at"]
        out.append(row)
    return out


def lead_frame(spark, subset=None):
    names = [f.name for f in LEAD_SCHEMA.fields]
    data = [tuple(r[n] for n in names) for r in rows() if subset is None or r["lead_id"] in subset]
    return spark.createDataFrame(data, LEAD_SCHEMA)
