"""Generate small test tables that cover many edge cases.

All data is synthetic, including the corrupted text and files. It covers skewed keys, ties,
nulls, empty and non-ASCII strings, outlier dates, duplicate deliveries and malformed CSV.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.day_by_day import delisting_date, watch_date_for_promotion
from tests.support import HEADERS, day
from watchbook.functions.csv_text import BOM

EDGE_CASE_STRINGS = [
    "",
    " ",
    'a"b',
    "a,b",
    "a\r\nb",
    "a\rb",
    "a\\",
    "é",
    "７",
    "\U0001f600",
    "a|b;c",
]
EDGE_CASE_KEYS = [
    None,
    "aaaaaaaa00001",
    "AAAAAAAA00002\n",
    "AAAA-AAAA99999",
    *EDGE_CASE_STRINGS,
]
INCIDENTS = (
    ["PAIEMENT"] * 8 + ["SURENDETTEMENT"] * 4 + [None, "paiement", "７", "\U0001f600"]
)
STATUSES = (
    ["SURVEILLANCE"] * 6 + ["INSCRIT"] * 4 + ["NON_INSCRIT", "INSCRIT ", "", None]
)
RUN_DAYS = (day("08-19"), day("11-14"))


class _TableGenerator(random.Random):
    def key(self, n_clients=160):
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_KEYS)
        return f"AAAAAAAA{self.randrange(n_clients) if self.random() < 0.9 else 0:05d}"

    def between(self, start, end):
        return start + timedelta(days=self.randint(0, (end - start).days))

    def near(self, base, max_days=2):
        return self.between(
            base - timedelta(days=max_days), base + timedelta(days=max_days)
        )

    def dirty(self, value):
        edge_case_dates = [
            None,
            None,
            date(1970, 1, 1),
            date(1969, 12, 31),
            date(2052, 2, 29),
        ]
        return self.choice(edge_case_dates) if self.random() < 0.07 else value

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def register(self):
        rows = []
        for _ in range(420):
            status = self.choice(STATUSES)
            event_date = self.between(day("06-20"), day("11-18"))
            watch_date = (
                event_date
                if status == "SURVEILLANCE"
                else self.choice([None, self.near(event_date, 40)])
            )
            listing_date = (
                event_date if status == "INSCRIT" or self.random() < 0.05 else None
            )
            dates = self.dirty(watch_date), self.dirty(listing_date)
            file_date = self.choice([event_date, event_date, self.near(event_date, 45)])
            key = self.key()
            rows.append((key, status, self.choice(INCIDENTS), *dates, file_date))
            if status == "INSCRIT" and self.random() < 0.3:
                rows.append(
                    (
                        key,
                        status,
                        self.choice(INCIDENTS),
                        self.dirty(watch_date),
                        listing_date,
                        event_date,
                    )
                )
            if status == "SURVEILLANCE" and self.random() < 0.25:
                promotion_date = event_date + timedelta(days=self.randint(30, 38))
                rows.append(
                    (
                        key,
                        "INSCRIT",
                        "PAIEMENT",
                        event_date,
                        promotion_date,
                        promotion_date,
                    )
                )
        for i in range(80):
            key, run_day = f"BBBBBBBB{i:05d}", RUN_DAYS[i % 2]
            watch_date = watch_date_for_promotion(key, run_day)
            listing_date = run_day - timedelta(
                days=self.choice([-1, 0, 18, 19, 20, 21, 22, 23, 24])
            )
            rows.append((key, "SURVEILLANCE", "PAIEMENT", watch_date, None, watch_date))
            rows += [
                (key, "INSCRIT", "PAIEMENT", None, listing_date, watch_date)
            ] * self.randrange(3)
        return self.with_repeats(rows)

    def delistings(self, inscription):
        rows = []
        for key, _, incident, watch_date, listing_date, file_date in self.choices(
            inscription, k=600
        ):
            start = listing_date or watch_date or file_date
            end_dates = [
                delisting_date(key or "", start, order) for order in ("big", "little")
            ]
            end = self.choice(end_dates) or start + timedelta(
                days=self.choice([-3, 0, 1, 17, 25, 60])
            )
            delisting_file_date = self.near(file_date + timedelta(days=15), 20)
            rows.append(
                (key, self.dirty(start), self.dirty(end), incident, delisting_file_date)
            )
        return rows

    def lookups(self):
        rows = []
        for _ in range(700):
            lookup_date = self.between(day("06-20"), day("11-18"))
            watch_date, listing_date = (
                self.choice([None, self.near(lookup_date, 3)]) for _ in range(2)
            )
            rows.append(
                (
                    self.key(220),
                    self.dirty(lookup_date),
                    self.choice(STATUSES),
                    watch_date,
                    listing_date,
                    lookup_date,
                )
            )
        return self.with_repeats(rows)

    def delivery(self):
        other_days = [self.between(day("11-12"), day("11-12", 84)) for _ in range(3)]
        arrival = self.choice([*RUN_DAYS, *other_days])
        received_at = datetime.combine(
            arrival, time(self.choice([0, 12, 23]), self.choice([0, 59]))
        )
        return (
            self.dirty(
                self.choice(
                    [arrival, arrival, self.near(arrival), self.near(arrival, 40)]
                )
            ),
            received_at,
        )

    def messages(self, count, *field_choices):
        return self.with_repeats(
            [
                (n, self.key(300), *map(self.choice, field_choices), *self.delivery())
                for n in range(count)
            ]
        )

    def candidates(self):
        days = [
            day("11-14", offset)
            for offset in (-1, 0, 0, 1, 2, 33, 34, 35, 36, 69, 70, 78, 79)
        ]
        return [(n, self.key(1500), self.dirty(self.choice(days))) for n in range(5000)]

    def reissues(self, tables):
        days = [
            day("01-05"),
            day("01-06"),
            *(row[-1] for row in tables["inscription"][:12]),
        ]
        feeds = ["consultation", "inscription", "radiation", "Radiation"]
        rows = [(self.choice(feeds), self.choice(days), self.key(5)) for _ in range(60)]
        return [(*row, *[None] * 6) for row in [*rows, ("other", day("01-01"), "A")]]

    def record(self, feed, file_date, error_rate):
        key = self.key(25) or ""
        fields = {
            "consultation": [
                key,
                file_date,
                self.choice(STATUSES),
                self.choice([None, file_date]),
                None,
            ],
            "inscription": [
                key,
                self.choice(STATUSES),
                "PAIEMENT",
                *[self.near(file_date, 9)] * 2,
            ],
            "radiation": [
                key,
                self.near(file_date, 9),
                file_date,
                self.choice(INCIDENTS),
            ],
        }[feed]
        fields = ["" if field is None else str(field) for field in fields]
        if self.random() < error_rate:
            bad_dates = [
                "2025-02-30",
                "2025-1-05",
                " 2025-01-05",
                "0000-01-01",
                "2025-01-05\n",
            ]
            fields[self.randrange(len(fields))] = self.choice(bad_dates)
        if self.random() < error_rate:
            fields = self.choice([[], [""], fields[:2], [*fields, ""], [*fields, "x"]])
        quoted_fields = ('"' + field.replace('"', '""') + '"' for field in fields)
        return ",".join(
            quoted if set(field) & set(',"\r\n') or self.random() < 0.03 else field
            for field, quoted in zip(fields, quoted_fields)
        )

    def content(self, feed, file_date, error_rate):
        header = HEADERS[feed].decode().strip()
        if self.random() < 2 * error_rate:
            quoted = ",".join(f'"{name}"' for name in header.split(","))
            invalid = [
                "",
                BOM + header,
                header.upper(),
                header + ",x",
                header.replace(",", ";"),
            ]
            header = self.choice([quoted, *invalid])
        records = [
            self.record(feed, file_date, error_rate)
            for _ in range(self.choice([0, 1, 3, 8]))
        ]
        newline = self.choice(["\r\n", "\r\n", "\n", "\r"])
        text = newline.join([header, *records]) + self.choice([newline, newline, ""])
        if self.random() < error_rate:
            text += "".join(self.choices('a,"\r\n', k=12))
        if self.random() < 2 * error_rate:
            return self.choice(
                [None, b"", text.encode("utf-16"), text.encode() + b"\xed\xa0\x80"]
            )
        return text.encode()

    def lakes(self):
        contents = {(7, feed, "2025-11-13.csv"): HEADERS[feed] for feed in HEADERS}
        for lake_id, error_rate in enumerate([0.02, 0.05, 0.2]):
            for feed in HEADERS:
                for offset in self.sample(range(45), 24):
                    file_date = day("10-03", offset)
                    content = contents[lake_id, feed, f"{file_date}.csv"] = (
                        self.content(feed, file_date, error_rate)
                    )
                    if content and self.random() < 0.2:
                        duplicate = self.choice(
                            [content, content.replace(b"\r\n", b"\n")]
                        )
                        contents[
                            lake_id,
                            feed,
                            f"{file_date}{self.choice(EDGE_CASE_STRINGS[1:])}.csv",
                        ] = duplicate
        for name in (
            "_a.csv",
            ".csv",
            "2025-02-30.csv",
            "2025-1-05.csv",
            "2025-10-05.CSV",
            "a",
        ):
            contents[3, "radiation", name] = contents[3, "radiation/old", name] = b"a\n"
        for offset in range(240):
            contents[4, "radiation", f"{day('01-01', 2 * offset)}.csv"] = b"a\n%d" % (
                offset // 2
            )
        timestamp = datetime(2025, 11, 13)
        return [(*path, timestamp, content) for path, content in contents.items()]

    def remote(self, files):
        rows = [(9, "radiation", "2025-01-01.csv", files[0][3], None)]
        for *metadata, content in [files[0], *self.sample(files[1:], 90)]:
            rows.append(
                (
                    *metadata,
                    self.choice([content, content, None, (content or b"")[::-1]]),
                )
            )
        return rows


def build_edge_case_tables(seed=7):
    """Return each table's rows as tuples in column order, keyed by table name."""
    generator = _TableGenerator(seed)
    tables = {"inscription": generator.register(), "consultation": generator.lookups()}
    tables["radiation"] = generator.delistings(tables["inscription"])
    tables["reissued_rows"] = generator.reissues(tables)
    tables["admissions"] = generator.messages(500, INCIDENTS)
    tables["lookup_requests"] = generator.messages(1200)
    tables["lookup_requests"] += [
        (2000 + n, f"BBBBBBBB{n:05d}", RUN_DAYS[n % 2], datetime(2025, 11, 14))
        for n in range(80)
    ]
    tables["candidates"] = generator.candidates()
    tables["lake_files"] = generator.lakes()
    tables["lake_folders"] = [
        (5, "Radiation"),
        (3, "inscription"),
        *((6, f) for f in HEADERS),
    ]
    tables["published_files"] = generator.remote(tables["lake_files"])
    return tables
