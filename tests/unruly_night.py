"""Generate a small random capture from low-cardinality values to produce many ties, overlaps and boundary cases.

All names, passports, phone numbers and corrupt files are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from nightledger.schemas import OPEN_END
from tests.support import write_capture
from tests.workbooks import build_workbook

_START = datetime(2024, 2, 25)
_SECOND = timedelta(seconds=1)
_HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)
_FILE_DATES = ("28022024", "29022024", "01032024")
_EXPIRY_DATES = (
    None,
    date(1899, 1, 1),
    date(2024, 2, 26),
    date(2024, 2, 28),
    date(2024, 3, 28),
    date(2024, 3, 29),
)
_CITIES = ("Омск", "омск", "Évry", "Bonn", "Ürgüp", "", None)


def write_edge_case_capture(output_dir: Path, seed: int) -> str:
    generator = _CaptureGenerator(seed)
    transactions = (
        generator.transactions(stories=200, ids=range(500))
        + generator.closing_guesses()
    )
    return write_capture(
        output_dir,
        clients_hist=generator.history(generator.client, "C", 9),
        accounts_hist=generator.history(generator.account, "A", 12),
        cards_hist=generator.history(generator.card, "K", 20),
        terminals_hist=generator.history(generator.terminal, "T", 10),
        source_clients=generator.source(generator.client, "C", 9),
        source_accounts=generator.source(generator.account, "A", 12),
        source_cards=generator.source(generator.card, "K", 20),
        fact_transactions=transactions,
        fact_blacklist=[
            (generator.key("P", 8), generator.or_null(generator.moment()))
            for _ in range(10)
        ],
        load_marks=[
            ("public", "clients_hist", _START + timedelta(days=1)),
            ("public", "cards_hist", _START + timedelta(days=2)),
            ("public", "fact_transactions", _START + timedelta(days=2, hours=5)),
            ("public", "fraud_report", datetime(2030, 1, 1)),
            ("public", "something_else", _START),
        ],
        drop_lines=generator.lines(transactions),
        drop_workbooks=generator.workbooks(),
    )


class _CaptureGenerator(random.Random):
    def or_null(self, value, null_probability: float = 0.06):
        return None if self.random() < null_probability else value

    def key(self, prefix: str, num_keys: int) -> str | None:
        return self.or_null(f"{prefix}{self.randrange(num_keys)}")

    def padded(self, value):
        return (
            self.choice(["", "", "\u00a0", "\t"]) + value + self.choice(["", " "])
            if type(value) is str
            else value
        )

    def moment(self, days: int = 3) -> datetime:
        """Return a random timestamp, usually within a second of midnight, noon or another hour boundary."""
        hour = self.choice([0, 0, 12, 23, self.randrange(24)])
        return (
            _START
            + timedelta(days=self.randrange(days), hours=hour)
            + self.choice([-1, 0, 0, 1, 3000]) * _SECOND
        )

    def client(self, key) -> tuple:
        names = (self.choice(["Ёлкин", "Ёлкин", "Zoë", "", None]) for _ in range(3))
        phone = self.choice(["", None, f"+0{self.randrange(25)}"])
        return (
            key,
            *names,
            self.choice(_EXPIRY_DATES[:2]),
            self.key("P", 14),
            self.choice(_EXPIRY_DATES),
            phone,
        )

    def account(self, key) -> tuple:
        return key, self.choice(_EXPIRY_DATES), self.key("C", 10)

    def card(self, key) -> tuple:
        return key, self.key("A", 13)

    def terminal(self, key) -> tuple:
        return (
            key,
            "ATM",
            self.choice(_CITIES),
            self.choice(["1 Main St", "1 Main St", "1 Main St", None]),
        )

    def history(self, entity_factory, prefix: str, num_keys: int) -> list[tuple]:
        rows = []
        for key in [None, *(f"{prefix}{index}" for index in range(num_keys))]:
            starts = [self.choice([datetime(2023, 1, 1)] * 4 + [self.moment()])]
            starts += sorted(self.moment() for _ in range(self.choice([0, 0, 1, 3])))
            values = entity_factory(key)
            for start, end in zip(
                starts, [*(next_start - _SECOND for next_start in starts[1:]), OPEN_END]
            ):
                values = self.choice([values, entity_factory(key)])
                fuzzed_end = self.choice(
                    [end] * 8 + [OPEN_END, OPEN_END, None, self.moment()]
                )
                rows += [
                    (*values, self.or_null(start), fuzzed_end, self.random() < 0.2)
                ] * self.choice([1] * 9 + [2])
        return self.sample(rows, len(rows))

    def source(self, entity_factory, prefix: str, num_keys: int) -> list[tuple]:
        rows = []
        for _ in range(num_keys + 3):
            values = entity_factory(self.key(prefix, num_keys + 3))
            for _ in range(self.choice([1, 1, 2, 6])):
                values = self.choice([values, entity_factory(values[0])])
                updated_at = self.moment() + self.choice([0, 0, 0.4, 0.5]) * _SECOND
                rows.append(
                    (
                        *map(self.padded, values),
                        self.or_null(self.moment()),
                        self.or_null(updated_at, 0.3),
                    )
                )
        return rows

    def transactions(self, stories: int, ids: range, days: int = 4) -> list[tuple]:
        """Generate ``stories`` short per-card bursts, most matching or nearly matching the amount-guessing pattern."""
        rows = []
        for _ in range(stories):
            card = self.key("K", 22)
            timestamp = self.moment(days) - self.choice([0, 2, 800]) * _SECOND
            amount = 900
            gap_seconds = self.choice(
                [(0, 1, 1, 1), (399, 400, 400, 401), (1, 400), (0, 3600, 3601)]
            )
            for result in ["reject", "reject", "reject", "success", "success"][
                : self.choice([1, 4, 4, 4, 5])
            ]:
                timestamp += self.choice(gap_seconds) * _SECOND
                amount -= self.choice([100] * 12 + [0])
                oper_type = self.choice(
                    ["withdraw"] * 24 + ["payment", "deposit", "WITHDRAW"]
                )
                fuzzed_amount = Decimal(
                    self.choice([amount] * 30 + [-5, 10**15 - 1])
                ) + Decimal("0.37")
                row = (
                    f"{self.choice(ids):05}",
                    timestamp,
                    card,
                    oper_type,
                    fuzzed_amount,
                    result,
                    self.key("T", 11),
                )
                rows += [
                    tuple(self.or_null(value, 0.015) for value in row)
                ] * self.choice([1] * 25 + [2, 7])
        return self.sample(rows, len(rows))

    def closing_guesses(self) -> list[tuple]:
        """Generate amount-guessing sequences that are not masked by a later withdrawal."""
        start = _START + timedelta(days=4, hours=9)
        return [
            (
                f"9{step}",
                start + step * 400 * _SECOND,
                card,
                "withdraw",
                Decimal(9 - step),
                result,
                None,
            )
            for card in [None, *(f"K{index}" for index in range(8))]
            for step, result in enumerate(["success", "reject", "reject", "success"])
        ]

    def lines(self, stored: list[tuple]) -> list[tuple]:
        files = {
            "Transactions_28022024.txt": [_HEADER, self.line(stored[0])],
            "transactions_blank_28022024.txt": ["", "\u3000"],
            "transactions_bare_28022024.txt": [" ", _HEADER],
            "transactions_bad_29022024.txt": [
                _HEADER,
                self.line(stored[0]),
                "1;2024-02-30 00:00:00;1.2.3;K1",
            ],
            "transactions_wide_29022024.txt": [
                _HEADER,
                "9;2024-02-28 10:00:00;5;K1;payment;success;T1;",
            ],
            "transactions_mixed_01032024.txt": [
                ' amount ;x;"card_num";amount;transaction_id',
                '7,005;y;"K;1";8;3;z',
            ],
            "terminals_text_01032024.txt": ["terminal_id", "T1"],
        }
        for file_date in (*_FILE_DATES, "undated"):
            rows = self.transactions(
                stories=12, ids=range(450, 600), days=6
            ) + self.sample(stored, 4)
            files[f"transactions 100%+é_{file_date}.csv"] = [
                "\u00a0",
                _HEADER,
                *map(self.line, rows),
                "",
            ]
        return [
            (name, line_num, line)
            for name, lines in files.items()
            for line_num, line in enumerate(lines, 1)
        ]

    def line(self, transaction: tuple) -> str:
        trans_id, timestamp, card, oper_type, amount, result, terminal = transaction
        timestamp = (
            timestamp and f"{timestamp}{self.choice(['', '', '', '.4999999', '.5'])}"
        )
        amount = amount and str(amount).replace(".", self.choice(".,"))
        fields = (
            self.padded(field) or ""
            for field in (
                trans_id,
                timestamp,
                amount,
                card,
                oper_type,
                result,
                terminal,
            )
        )
        return ";".join(self.choice([field, f'"{field}"']) for field in fields)

    def workbooks(self) -> list[tuple]:
        files = {
            "terminals_empty_28022024.xlsx": b"",
            "terminals_cut_29022024.xlsx": build_workbook([["id"], ["T1"]])[:-40],
            "terminals_nodate_30022024.xlsx": build_workbook([["id"], ["T1"]]),
            "terminals_wide_01032024.xlsx": build_workbook(
                [["id"], ["T1", None, None, None, "x"]]
            ),
            "passport_blacklist_bad_28022024.xlsx": build_workbook(
                [["date"], ["soon", "P1"]]
            ),
            "transactions_28022024.xlsx": build_workbook([["id"], ["1"]]),
        }
        base_terminals = [self.terminal(f"T{index}") for index in range(13)]
        for file_date in _FILE_DATES:
            for office in ("north", "south"):
                terminals = [
                    *self.sample(base_terminals, 5),
                    (),
                    self.terminal(self.key("T", 13)),
                    self.terminal(None),
                ]
                sheet = [
                    ["id"],
                    *([self.padded(value) for value in row] for row in terminals),
                ]
                files[f"terminals_{office}_{file_date}.xlsx"] = build_workbook(
                    sheet, inline=office == "north"
                )
            dates = (45347, 45348.5, " 2024-02-26", "2024-02-27 00:00:01", None)
            entries = [
                [self.choice(dates), self.padded(self.key("P", 14))] for _ in range(5)
            ]
            files[f"passport_blacklist_{file_date}.xlsx"] = build_workbook(
                [["date", "passport"], *entries]
            )
        return list(files.items())
