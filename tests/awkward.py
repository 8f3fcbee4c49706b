"""A small synthetic loan dataset covering the edge cases that the source tables allow.

The data is skewed: one customer accounts for a third of every table. Timestamps are drawn from
a small pool, so ties and adjacent intervals are common, and many fall on midnights, month ends
and run times. Nullable columns contain frequent nulls, and some rows are duplicated.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.helpers import at, write_tables
from tests.odd_lines import CUSTOMER_LINES, LOAN_LINES, delivered

RUNS = [
    at("2025-01-15 02:00"),
    at("2025-03-09 02:30"),
    at("2025-08-01"),
    at("2025-12-31 02:00"),
]
HOT_CUSTOMER_ID = 1

_BOUNDARY_TIMESTAMPS = [
    "2022-12-31",
    "2023-03-12 02:30",
    "2023-06-30 23:59:59.999999",
    "2023-12-31",
    "2024-06-30 12:00",
    "2024-12-31 10:00:00.5",
]
_TIERS = 4 * ["Standard", "Premium", "High-Risk"] + [
    None,
    None,
    "standard",
    "Premium ",
    "",
]


def write_edge_case_dataset(data_dir, seed):
    return write_tables(data_dir, **generate_edge_case_tables(seed))


def generate_edge_case_tables(seed):
    generator = _RandomRowGenerator(seed)
    return {
        "raw_loans": [generator.raw_loan(i) for i in range(450)],
        "customer_versions": generator.with_copies(
            generator.version() for _ in range(210)
        ),
        "customer_extracts": generator.with_copies(
            row
            for customer_id in range(1, 46)
            for row in generator.extracts(customer_id)
        ),
        "customer_changes": generator.with_copies(
            generator.customer_change(i) for i in range(270)
        ),
        "loan_changes": generator.with_copies(
            generator.loan_change(i) for i in range(270)
        ),
        "tier_updates": [generator.tier_update(i) for i in range(120)],
        "deletion_requests": [generator.deletion_request(i) for i in range(16)],
        "loan_lines": delivered(line for line, _ in LOAN_LINES),
        "customer_lines": delivered(line for line, _ in CUSTOMER_LINES),
    }


class _RandomRowGenerator(Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.old = self._instants(datetime(2022, 10, 1), 820) + [
            at(text) for text in _BOUNDARY_TIMESTAMPS
        ]
        self.recent = self._instants(datetime(2025, 1, 1), 380) + RUNS

    def _instants(self, start, days):
        midnights = [start + timedelta(days=self.randrange(days)) for _ in range(20)]
        return midnights + [
            m + timedelta(seconds=self.uniform(0, 86_399)) for m in midnights
        ]

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=12) + 30 * [self.choice(rows)]
        self.shuffle(rows)
        return rows

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def customer(self):
        return HOT_CUSTOMER_ID if self.random() < 1 / 3 else self.randrange(2, 50)

    def customer_attributes(self):
        email = f"a{self.randrange(150)}@example.org"
        return {
            "full_name": self.choice(6 * ["Ann"] + ["Åsa", None]),
            "email": self.choice([email, f" {email.upper()} ", "", " ", None, None]),
            "city": self.maybe("Pune"),
            "risk_tier": self.choice(_TIERS),
            "member_since": self.maybe(date(2020, 6, 1)),
        }

    def loan_attributes(self):
        day = self.choice(self.old + self.recent).date() + timedelta(
            days=self.randint(-1, 1)
        )
        cents = self.choice([0, -500, 10**14 - 1, *self.choices(range(10**7), k=9)])
        return {
            "customer_id": self.maybe(self.customer()),
            "loan_type": self.maybe(
                self.choice(["Personal", "SMB", "Home", "Auto", "auto"])
            ),
            "principal_amount": self.maybe(Decimal(cents).scaleb(-2)),
            "origination_date": self.maybe(day),
            "status": self.maybe(
                self.choice(3 * ["active"] + ["closed", "defaulted", "ACTIVE"])
            ),
        }

    def raw_loan(self, loan_id):
        return {
            "loan_id": loan_id,
            "_synced_at": self.choice(self.recent),
            **self.loan_attributes(),
        }

    def version(self):
        start, end = self.choices(self.old, k=2)
        if self.random() < 0.85:
            start, end = sorted([start, end])
        return {
            "scd_id": f"{self.getrandbits(128):032x}",
            "customer_id": self.customer(),
            "updated_at": self.maybe(start),
            "valid_from": start,
            "valid_to": self.choice([end, end, start + timedelta(days=9), None]),
            **self.customer_attributes(),
        }

    def extracts(self, customer_id):
        row = {"customer_id": customer_id}
        for run_at in RUNS:
            if run_at == RUNS[0] or self.random() < 0.5:
                row |= self.customer_attributes()
                row["_is_deleted"] = self.maybe(self.random() < 0.2)
            if run_at == RUNS[0] or self.random() < 0.6:
                row["updated_at"] = self.maybe(self.choice(self.old + self.recent))
            if self.random() < 0.75:
                sync_lag = timedelta(
                    hours=24 * RUNS.index(run_at) + self.choice([0, 5])
                )
                yield row | {"extracted_at": run_at, "_synced_at": run_at - sync_lag}

    def change(self, change_id):
        changed_at = self.choice(self.recent)
        return {
            "change_id": change_id,
            "op": self.choice(["I", "I", "U", "U", "U", "D", "d"]),
            "changed_at": changed_at,
            "_synced_at": changed_at
            + timedelta(hours=self.choice([0, 0, 24, 48, 900, -3])),
        }

    def customer_change(self, change_id):
        attributes = self.choice(
            [self.customer_attributes(), {"risk_tier": "Standard"}]
        )
        return {"customer_id": self.customer(), **self.change(change_id), **attributes}

    def loan_change(self, change_id):
        loan_id = 440 if self.random() < 1 / 3 else self.randrange(410, 490)
        return {"loan_id": loan_id, **self.change(change_id), **self.loan_attributes()}

    def tier_update(self, update_id):
        return {
            "update_id": update_id,
            "customer_id": self.customer(),
            "new_tier": self.choice(_TIERS),
            "updated_at": self.choice(self.old + self.old + self.recent),
        }

    def deletion_request(self, request_id):
        return {
            "request_id": request_id,
            "customer_id": self.randrange(2, 56),
            "request_kind": self.choice(["erasure", " Erasure ", "closure", None]),
            "requested_at": RUNS[-1],
        }
