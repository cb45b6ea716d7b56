"""Small random edge-case tables with many nulls, ties, hot keys, boundary values and malformed JSON.

All names, numbers and corrupted text here are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

START_TIME = datetime(2024, 5, 30)
CURRENCIES = ["KZT", "KZT", "KZT", "KZT", "USD", "USD", "EUR", "RUB", "usd", None]
NAMES = ["Sana", "Jo", "jo", " Jo", "", "Әлия", "Zoë", "𠮷田", None]
DEPARTMENTS = ["IT", "IT", "IT", "it", "IT ", "HR", "Sales", "Sales", "Legal", None]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines\r\n",
    "100%25 \\N",
    "\\",
    None,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "17",
    "null",
    "[{}]",
    '{"a": 1',
    '{"a": 1} trailing',
    "{'a': 1}",
    '{"a": 01}',
    '{"a": 1}}',
]
# Synthetic JSON injection payloads: each closes the envelope around the document and appends extra content.
JSON_INJECTION_OBJECTS = [
    '{"first_name":"B"}],"complete":true} junk',
    '{"grantee":"u","role":"admin"}],"x":[1',
    '{"v":1}],"body":[{"v":2}',
    '{"v":1},{"v":"seal"}]}',
]
JSON_INJECTION_PAYROLLS = [
    '[{"iin":"000000000002","amount":5}]],"x":[1',
    '[{"iin":"000000000002","amount":1}]],"body":[[{"iin":"000000000002","amount":90}]',
]
# Pairs of JSON row images, and whether their `v` fields are equal.
JSON_COMPARISON_CASES = [
    ('{"v":9007199254740993}', '{"v":9.007199254740992e15}', False),
    ('{"v":9007199254740993}', '{"v":9.007199254740993E+15}', True),
    ('{"v":' + "1" * 40 + "}", '{"v":' + "1" * 39 + "2}", False),
    ('{"v":1,"v":2}', '{"v":2}', True),
    ('{"v":{"a":1,"b":[-0,0.10],"a":2}}', '{"v":{"b":[0e5,1e-1],"\\u0061":2.0}}', True),
    ('{"v":1,"w":{"a":1,"a":2}}', '{"v":2,"w":{"a":2}}', False),
    ('{"v":[1,-1]}', '{"v":[-1,1]}', False),
    ('{"v":["1="]}', '{"v":[1]}', False),
    ('{"v":{"1":[]}}', '{"v":{"1.0":[]}}', False),
    ('{"v":"null"}', '{"v":null}', False),
]


class RandomDataGenerator(Random):
    def pick(self, *values):
        return self.choice(values)

    def key(self, num_keys: int) -> int | None:
        """Return a skewed foreign key: about a third reference the first row, and a few are null or orphaned."""
        return self.choices(
            [1, self.randint(1, num_keys), None, num_keys + 7], [33, 61, 3, 3]
        )[0]

    def time(self) -> datetime:
        return START_TIME + timedelta(
            hours=self.randrange(48), seconds=self.pick(0, 0, 59.999999, 60, 1800)
        )

    def document(self, **field_options: list[str]) -> str | None:
        """Return occasionally invalid JSON in which each field usually takes its first option and may be omitted."""
        if self.random() < 0.06:
            return self.choice(INVALID_JSON_OBJECTS)
        fields = [
            f'"{key}" : {options[0] if self.random() < 0.85 else self.choice(options)}'
            for key, options in field_options.items()
            if self.random() < 0.96
        ]
        return "{" + ",".join(self.sample(fields, len(fields))) + "}"

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    accounts = _generate_accounts(rng)
    return {
        "bank_customers": _generate_customers(rng),
        "bank_accounts": accounts,
        "exchange_rates": _generate_rates(rng),
        "bank_transactions": _generate_ledger(rng, accounts),
        "payment_requests": rng.redelivered(_generate_requests(rng, accounts)),
        "audit_log": _generate_audit_log(rng),
        "account_changes": rng.redelivered(_generate_changes(rng)),
        "insert_feed": rng.redelivered(_generate_feed(rng)),
        **_generate_staff(rng),
        **_generate_orders(rng),
    }


def _generate_customers(rng: RandomDataGenerator) -> list[dict]:
    return [
        {
            "customer_id": customer_id,
            "tin": str(100_000_000_000 + customer_id) if customer_id != 19 else "019",
            "full_name": rng.choice(NAMES) or "Nobody",
            "email": rng.pick(
                "a@mail.test",
                "A@Mail.Test",
                " a@mail.test",
                f"{customer_id}@inbox.test",
                "É@x.test",
                "",
                None,
            ),
            "status": {2: "blocked", 3: "Active", 4: None, 5: None}.get(
                customer_id, "active"
            ),
            "daily_limit_kzt": (
                9000
                if customer_id == 1
                else rng.pick(0, 300, 2000, 2000, 50_000, 50_000, None)
            ),
        }
        for customer_id in range(1, 21)
    ]


def _generate_accounts(rng: RandomDataGenerator) -> list[dict]:
    hot_account_overrides = {
        "customer_id": 1,
        "currency": "KZT",
        "balance": 500,
        "is_active": True,
    }
    return [
        {
            "account_id": account_id,
            "account_number": f"KZ{account_id}",
            "customer_id": account_id if account_id <= 5 else rng.key(20),
            "currency": rng.choice(CURRENCIES),
            "balance": rng.pick(
                0, 100, 100, 500, "1000.01", 5000, -50, "9999999999999.99", None
            ),
            "is_active": rng.pick(*[True] * 8, False, None),
        }
        | (hot_account_overrides if account_id == 1 else {})
        for account_id in range(1, 41)
    ]


def _generate_rates(rng: RandomDataGenerator) -> list[dict]:
    base_rates = {
        "USD KZT": 4.5,
        "EUR KZT": 5,
        "RUB KZT": 0.5,
        "KZT USD": 0.2,
        "KZT RUB": 2,
        "USD EUR": 0.9,
        "KZT KZT": 3,
    }
    rows = []
    for pair, rate in base_rates.items():
        for hour in rng.sample(range(-4, 48), 12):
            valid_from = START_TIME + timedelta(hours=hour)
            valid_hours = rng.pick(-1, 0, 1, 2, 5, 12, 24, None)
            rows.append(
                {
                    "rate_id": len(rows) + 1,
                    "from_currency": pair[:3],
                    "to_currency": pair[4:],
                    "rate": f"{rate + rng.pick(0, 0.005, 0.012345):.6f}",
                    "valid_from": valid_from,
                    "valid_to": (
                        None
                        if valid_hours is None
                        else valid_from + timedelta(hours=valid_hours)
                    ),
                }
            )
    return rows


def _pick_currency(
    rng: RandomDataGenerator, accounts: list[dict], account_id: int | None
) -> str | None:
    use_account_currency = (
        account_id is not None and account_id <= len(accounts) and rng.random() < 0.9
    )
    return (
        accounts[account_id - 1]["currency"]
        if use_account_currency
        else rng.choice(CURRENCIES)
    )


def _generate_ledger(rng: RandomDataGenerator, accounts: list[dict]) -> list[dict]:
    boundary_times = [
        datetime(2024, 4, 1),
        datetime(2024, 5, 1),
        datetime(2024, 5, 24),
        datetime(2024, 6, 1),
        None,
    ]
    rows = []
    for i in range(500):
        sender_id = rng.key(40)
        amount = rng.pick(1, 1, "10.01", 50, 100, 300, 0, -40)
        rows.append(
            {
                "transaction_id": 10 * i,
                "from_account_id": sender_id,
                "to_account_id": rng.key(40),
                "amount": amount,
                "currency": _pick_currency(rng, accounts, sender_id) or "KZT",
                "amount_kzt": (
                    rng.pick(5_000_000, "5000000.01")
                    if i % 50 == 0 and sender_id != 1
                    else amount
                ),
                "type": rng.pick(*["transfer"] * 5, "deposit", "Transfer", None),
                "status": rng.pick(
                    *["completed"] * 7, "pending", "pending", "reversed", None
                ),
                "created_at": rng.pick(
                    rng.time(),
                    rng.time(),
                    rng.time() - timedelta(days=30),
                    rng.choice(boundary_times),
                ),
                "description": rng.choice(TEXTS),
            }
        )
    return rows


def _generate_requests(rng: RandomDataGenerator, accounts: list[dict]) -> list[dict]:
    def generate_payment_json() -> str:
        tin = 100_000_000_000 + rng.randint(1, 22)
        iin = rng.pick(*[f'"{tin}"'] * 8, tin, "true", "null")
        amount = rng.pick(
            *["10", "50.005", '"100"'] * 12,
            *["-500", "0", "null"] * 3,
            "1e2",
            '" 5"',
            "true",
        )
        return rng.pick(
            *[f'{{"iin": {iin}, "amount": {amount}}}'] * 40,
            "{}",
            '{"description": "Bonus"}',
            "null",
        )

    rows = []
    for i in range(600):
        sender_id = rng.key(40)
        kind = rng.pick(*["transfer"] * 14, *["payroll"] * 5, "refund")
        payload = (
            "["
            + ", ".join(generate_payment_json() for _ in range(rng.randrange(5)))
            + "]"
        )
        rows.append(
            {
                "request_id": 3 * i,
                "requested_at": rng.time(),
                "kind": kind,
                "from_account_number": sender_id and f"KZ{sender_id}",
                "to_account_number": rng.pick(
                    *[f"KZ{rng.key(40)}"] * 30, "kz1", " KZ1", None
                ),
                "amount": rng.pick(
                    *[10, 50, 100, 100, "33.33", 400] * 5,
                    0,
                    -5,
                    "9999999999999.99",
                    None,
                ),
                "currency": _pick_currency(rng, accounts, sender_id),
                "description": rng.choice(TEXTS),
                "payments_json": rng.pick(
                    *[payload] * 20, payload[:-1], payload + "]", "{}", None
                ),
            }
        )
    return rows


def _generate_audit_log(rng: RandomDataGenerator) -> list[dict]:
    def generate_account_json() -> str | None:
        return rng.document(
            balance=[
                rng.pick("5", "5.00", '"5.0"', "7.5"),
                "0.5e1",
                "null",
                '"five"',
                "1234567890123.456",
            ],
            currency=['"KZT"', "5.10", "true", '["KZT"]', '"K\\u005aT"'],
            is_active=["true", "false", '"true"', "1", "null"],
            tags=[
                '{"a": [1, 2.0], "b": null}',
                '{"b": null, "a": [1.0, 2e0]}',
                '{"a": [2, 1], "b": null}',
            ],
        )

    def generate_batch_json() -> str | None:
        return rng.document(
            type=[
                '"batch_summary"',
                '"batch\\u005fsummary"',
                '"salary_payment"',
                '["batch_summary"]',
            ],
            company_account=[rng.pick('"KZ1"', '"KZ2"'), "12", "null"],
            company_currency=['"KZT"', "false"],
            successful=["3", '"4"', "2.0", "3000000000"],
            failed=[rng.pick("0", "1"), "0.0", '"0"', "0e0", "false"],
            total_amount=["10.005", '"20"', "1e3", "99999999999999"],
            status=[
                rng.pick('"success"', '"failed"'),
                '"Success"',
                '["success"]',
                '{"status": "success"}',
            ],
        )

    def generate_grant_json() -> str | None:
        grantee = [
            rng.pick(f'"role{rng.randrange(14)}"', f'"user{rng.randrange(9)}"'),
            "7",
            "null",
        ]
        if rng.random() < 0.4:
            return rng.document(
                grantee=grantee, role=[f'"role{rng.randrange(14)}"', "7"]
            )
        privilege = [rng.pick('"ALL"', '"SELECT"', '"UPDATE"'), '"all"', "1"]
        return rng.document(
            grantee=grantee,
            object=[rng.pick('"a"', '"b"')],
            privilege=privilege,
            role=["null", "1"],
        )

    json_generators = {
        "accounts": generate_account_json,
        "batch_processing": generate_batch_json,
        "role_grants": generate_grant_json,
    }
    return [
        {
            "log_id": log_id,
            "table_name": table,
            "record_id": rng.key(30) or 0,
            "action": rng.pick(
                "INSERT",
                "INSERT",
                "INSERT",
                "UPDATE",
                "UPDATE",
                "DELETE",
                "insert",
                None,
            ),
            "old_values": json_generators[table](),
            "new_values": json_generators[table](),
            "changed_at": rng.pick(
                *[rng.time() - timedelta(days=16)] * 6, datetime(2024, 5, 15), None
            ),
        }
        for log_id, table in enumerate(rng.choices(list(json_generators), k=700), 1)
    ]


def _generate_changes(rng: RandomDataGenerator) -> list[dict]:
    operations = (
        ["update"] * 8
        + ["insert", "delete", "delete", "Update"]
        + ["savepoint", "rollback_to"] * 3
    )
    rows = []
    for i in range(700):
        is_long_running = rng.random() < 0.33
        terminal_ops = (
            ["commit", "commit", "rollback"]
            if not is_long_running
            else ["commit"] if i > 600 else []
        )
        row = {
            "account_number": f"N{i}",
            "currency": rng.choice(CURRENCIES),
            "balance": rng.pick(1, "2.50", None),
        }
        rows.append(
            {
                "seq": 2 * i,
                "txn_id": 0 if is_long_running else 1 + i // 12 + rng.randrange(4),
                "op": rng.choice(operations + terminal_ops),
                "savepoint_name": rng.pick("a", "a", "b", "A", None),
                "account_id": rng.key(45),
                "new_row": rng.pick(*[row] * 9, None),
                "changed_by": rng.choice(NAMES),
                "changed_at": rng.time(),
            }
        )
    return rows


def _generate_feed(rng: RandomDataGenerator) -> list[dict]:
    def generate_keys(num_keys: int) -> list[str]:
        key = rng.pick(1, rng.randint(1, num_keys), rng.randint(1, num_keys))
        return [
            str(key),
            f'"{key}"',
            f'"0{key}"',
            f"{key}.0",
            "null",
            "9223372036854775808",
        ]

    def generate_names() -> list[str]:
        return [
            json.dumps(rng.choice(NAMES)),
            "1.50",
            "true",
            json.dumps("𠮷" * 50),
            json.dumps("x" * 51),
            "{}",
        ]

    dates = [
        '"2024-4-4"',
        '"2024-02-29"',
        '"2023-02-29"',
        '""',
        '"2024-04-04 "',
        '"2024-04-04\\n"',
        "20240404",
        "null",
    ]
    prices = [
        "10.125",
        '"52000"',
        "0",
        "-0.00000000001",
        "-1",
        "99999999.995",
        "1e3",
        '"1."',
        '"+1"',
        "1" + "0" * 28,
    ]
    quantities = ["2", '"2"', "0", "-1", "2147483648", "null"]
    statuses = ['"pending"', '"Pending"', "null"]
    json_generators = {
        "customers": lambda: rng.document(
            customer_id=generate_keys(40),
            name=generate_names(),
            email=[f'"{rng.key(40)}@x.test"', '""', "null"],
            registration_date=dates,
        ),
        "products": lambda: rng.document(
            product_id=generate_keys(30),
            name=generate_names(),
            price=prices,
            stock_quantity=quantities,
        ),
        "orders": lambda: rng.document(
            order_id=generate_keys(60),
            customer_id=generate_keys(40),
            order_date=dates,
            total_amount=prices,
            status=statuses,
        ),
        "order_details": lambda: rng.document(
            order_detail_id=generate_keys(200),
            order_id=generate_keys(60),
            product_id=generate_keys(30),
            quantity=quantities,
            unit_price=prices,
        ),
        "employees": lambda: rng.document(
            first_name=generate_names(),
            last_name=generate_names(),
            department=[json.dumps(rng.choice(DEPARTMENTS))],
            salary=prices,
            hire_date=dates,
            **rng.pick({"status": statuses}, {"Status": statuses}),
        ),
        "Orders": lambda: "{}",
    }
    return [
        {
            "line_id": line_id,
            "statement_id": rng.pick(0, line_id // 3, line_id // 3),
            "target": target,
            "row_json": json_generators[target](),
            "received_at": rng.time(),
        }
        for line_id, target in enumerate(
            rng.choices(list(json_generators), [5, 3, 5, 5, 6, 1], k=800), 1
        )
    ]


def _generate_staff(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    dates = [
        date(2019, 5, 31),
        date(2020, 1, 1),
        date(2020, 2, 29),
        date(2023, 1, 4),
        date(2023, 6, 1),
    ]
    dates += [date(2024, 2, 2), date(2024, 6, 5), date(2025, 5, 31), None]
    salaries = [
        0,
        "-0.06",
        "30000.06",
        "45454.55",
        50_000,
        52_000,
        55_000,
        60_000,
        65_000,
        70_000,
        "99999999.99",
        None,
    ]
    budgets = [
        "0.50",
        "-0.05",
        100_000,
        150_000,
        "150000.01",
        1_500_000,
        15_000_000,
        "15000000.01",
        None,
    ]
    return {
        "departments": [
            {
                "dept_id": dept_id,
                "dept_name": rng.choice(DEPARTMENTS),
                "location": rng.pick("Building A", "Building D", "building a", None),
                "budget": rng.pick(100_000, 100_001, None),
                "manager_id": rng.key(150),
            }
            for dept_id in range(1, 61)
        ],
        "employees": [
            {
                "emp_id": emp_id,
                "first_name": rng.choice(NAMES[2:]),
                "last_name": rng.choice(NAMES),
                "department": rng.choice(DEPARTMENTS),
                "dept_id": rng.key(60),
                "salary": rng.choice(salaries),
                "hire_date": rng.choice(dates),
                "status": rng.pick("Active", "Inactive", "Terminated", None),
                "manager_id": (
                    rng.pick(emp_id - 1, emp_id - 1, rng.key(150))
                    if emp_id != 100
                    else 100
                ),
                "email": rng.pick(
                    *[f"{rng.key(60)}@inbox.test"] * 8,
                    "A@MAIL.TEST",
                    "é@x.test",
                    "",
                    None,
                ),
                "phone": rng.pick(*[str(rng.randrange(60))] * 9, None),
            }
            for emp_id in range(1, 151)
        ],
        "projects": [
            {
                "project_id": project_id,
                "project_name": rng.pick("Atlas", "50%s off", f"P{project_id}", None),
                "dept_id": rng.key(60),
                "budget": rng.choice(budgets),
                "start_date": rng.choice(dates),
                "end_date": rng.choice(dates),
                "status": rng.pick("Active", "active", "Completed", None),
            }
            for project_id in range(1, 41)
        ],
        "assignments": [
            {
                "assignment_id": assignment_id,
                "employee_id": rng.key(150),
                "project_id": rng.key(30),
                "hours_worked": rng.pick("0.1", "-0.2", 0, 75, 500, "500.1", None),
                "assignment_date": rng.choice(dates),
            }
            for assignment_id in range(1, 301)
        ],
    }


def _generate_orders(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    return {
        "orders": [
            {
                "o_orderkey": order_key,
                "o_orderstatus": rng.pick("P", "F", "O", None),
                "o_totalprice": rng.pick(10.1, float("nan"), None),
                "o_orderdate": rng.pick("1995-12-31 23:59:59", "1996-01-01", None),
            }
            for order_key in range(1, 41)
        ],
        "lineitem": [{"l_orderkey": rng.key(40) or 0} for _ in range(100)],
    }
