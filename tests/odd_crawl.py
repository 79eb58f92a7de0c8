"""Generate a small random crawl with many ties, nulls, duplicates and malformed values.

All data is synthetic, including the intentionally malformed response bodies, pages and records.
"""

import random
from datetime import datetime, timedelta

from offerloom.schemas import CSV_HEADERS
from tests.builders import INFINITY, NAN, UPC_A, UPC_B, UPC_C, body, item

_CODES = [UPC_A] * 8 + [UPC_B] * 3 + [UPC_C, UPC_A[1:], "0" + UPC_B, "0" * 12, "3" * 20]
_SENTINELS = ["no upc"] * 5 + ["not a number", "not in text", " "]
_INVALID_CODES = [*_SENTINELS, "", UPC_A + "\n", "1234567", None]
_PRICES = [
    1.0,
    1.4,
    1.5,
    10.0,
    10.0,
    10.3,
    25.0,
    25.0,
    60.0,
    60.0,
    90.0,
    150.0,
    150.01,
    900.0,
]
_EDGE_CASE_PRICES = [0.0, -0.0, -5.0, NAN, INFINITY, None]
_WORDS = [
    "acme",
    "kettle",
    "Kettle",
    "red",
    "größe",
    'tall, 12"',
    "a\\b",
    "x\N{NO-BREAK SPACE}y",
]
_FEEDBACK = ["9000"] * 6 + [
    "5000",
    "5001",
    "-7",
    " 9000",
    "9" * 19,
    "unfound",
    "",
    None,
]
# The first timestamp falls in a daylight saving time gap in some time zones.
_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 23, 59),
    datetime(2024, 4, 14),
]


def generate_edge_case_crawl(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    generator = _CrawlDataGenerator(seed)
    return {
        "master_listings": generator.table("row_id", generator.stored_listing, 300),
        "crawl_listings": generator.table(
            "sighting_id", generator.sighting, 250, copies=25
        ),
        "search_responses": generator.table(
            "response_id", generator.response, 120, copies=15
        ),
        "listing_pages": generator.table("page_id", generator.page, 200, copies=20),
        "scrape_results": generator.table("scrape_id", generator.scrape_result, 60),
        "search_terms": generator.table("term_id", generator.term, 60),
        "csv_records": generator.csv_records(),
    }


class _CrawlDataGenerator(random.Random):
    def table(
        self, id_column: str, make_row, n_rows: int, copies: int = 0
    ) -> list[dict]:
        rows = [
            {id_column: row_id, **make_row()}
            for row_id in self.sample(range(-9, 9999), n_rows)
        ]
        return rows + self.choices(rows, k=copies)

    def url(self) -> str:
        return "u0" if self.random() < 0.15 else f"u{self.randrange(250)}"

    def moment(self) -> datetime:
        seconds = self.choice([0, 0, 0.5, 61])
        return self.choice(_TIMESTAMPS) + timedelta(
            days=self.choice([0, 1, 1, 8]), seconds=seconds
        )

    def phrase(self, max_words: int) -> str:
        separator = self.choice([" ", " ", "  ", "\t", "\n"])
        return separator.join(self.choices(_WORDS, k=self.randint(0, max_words)))

    def sighting(self) -> dict:
        return dict(
            upc=self.choice(_CODES * 2 + _INVALID_CODES),
            url=self.url(),
            price=self.choice(_PRICES * 2 + _EDGE_CASE_PRICES),
            title=self.choice([self.phrase(4)] * 9 + [None]),
            condition_id=self.choice(["1000", "1000", "3000", "unfound", "", None]),
            feedback=self.choice(_FEEDBACK),
            seller=self.choice(["Shop", "shop", "no store", "NA", None]),
            username=self.choice(["ann"] * 5 + ["bob", "", "unfound", None]),
            ean=self.choice([" "] * 20 + _CODES + _INVALID_CODES),
            captured_at=self.moment(),
            url_check=self.choice([" ", "yes", "yes", "no", "maybe", None]),
        )

    def stored_listing(self) -> dict:
        overrides = self.choice(
            [{}] * 12 + [{"url": None}, {"captured_at": None}, {"url": "U1"}]
        )
        return {**self.sighting(), **overrides}

    def term(self) -> dict:
        keys_by_kind = {
            "keyword": [self.phrase(2), self.phrase(3), "kettle"],
            "store": ["Shop", "Shop", "shop ", "no store"],
            "upc": [UPC_A, UPC_B, UPC_C, UPC_A[1:], "no upc"],
        }
        kind = self.choice([*keys_by_kind, *keys_by_kind, "brand"])
        key = self.choice(keys_by_kind.get(kind, ["acme"]) * 4 + [" ", None])
        return dict(query_kind=kind, query_key=key)

    def item(self) -> str:
        def sample_value(default: object, *edge_cases: str) -> str | None:
            return (
                self.choice([None, "", " ", *edge_cases])
                if self.random() < 0.08
                else str(default)
            )

        return item(
            sample_value(self.url().upper()),
            sample_value(self.choice(_PRICES), "10d", "NaN", " 2.5E1 ", "+.5", "1e999"),
            shipping_text=self.choice([None, sample_value(2.5, "Free")]),
            title=sample_value("Größe &amp; Acme", "<![CDATA[ A & B ]]>"),
            seller=sample_value("Shop"),
            username=sample_value("ann"),
            feedback=sample_value(9000, "12"),
            listing_type=sample_value("FixedPrice", "Auction"),
            condition_id=sample_value(1000),
        )

    def response(self) -> dict:
        total = self.choice([0, 199, 200, " 300 ", 300, 300, "many", None])
        full_body = body(*(self.item() for _ in range(self.randrange(7))), total=total)
        term = self.term()
        return dict(
            search_id=self.randrange(8),
            query_kind=term["query_kind"],
            query_key=term["query_key"] or "",
            search_mode=self.choice(
                ["cursor"] * 4 + ["paged", "lookup"] * 3 + ["other"]
            ),
            page_no=self.choice([0, 1, 1, 2, 3, 99, 100, 101]),
            account_no=self.choice([1, 2]),
            captured_at=self.moment(),
            body=self.choice(
                [full_body] * 16 + [full_body[:-9], "", "Bad gateway", None]
            ),
        )

    def page(self) -> dict:
        code = self.choice(_CODES).encode()
        fragments = [
            b"<td>UPC:</td>\n<td>%s</td>          " % code,
            b"<td>UPC:</td>\n<td>%s</td>          " % code,
            b"EAN&#58; %s\xff        " % code,
            b"upc&nbsp;%sBrand" % code,
            b"<script>UPC 1</script><!-- EAN -->",
            b"OCEAN caf\xc3\xa9 1 < 2 &amp;lt;",
        ]
        html = b"".join(self.choices(fragments, k=self.randrange(4))) + self.choice(
            [b"", b"<sty"]
        )
        fetched_html = self.choice([html, html, None])
        return dict(
            url=self.url(), fetched_at=self.moment(), http_status=200, html=fetched_html
        )

    def scrape_result(self) -> dict:
        row = self.sighting()
        scraped_fields = {
            name: row[name] for name in ("url", "upc", "ean", "url_check")
        }
        return {**scraped_fields, "scraped_at": self.moment()}

    def csv_records(self) -> list[dict]:
        backup_names = [f"2024030100000{second}_backup.csv" for second in range(3)]
        file_names = ["master.csv", "2024_backup.csv", *backup_names]
        rows = [
            dict(folder=folder, file_name=name, record_text=text)
            for folder in "abcdefghij"
            for name in self.sample(file_names, 4)
            for text in self.csv_file()
        ]
        return [{"record_id": 3 * index, **row} for index, row in enumerate(rows)]

    def csv_file(self) -> list[str]:
        headers = ["", "Unnamed: 0", *CSV_HEADERS.values()]
        headers = self.choice([headers, headers, self.sample(headers, 12)])
        values_by_header = {
            "UPC": [UPC_A, "12345678905.0", "123456789", "12.0", "NA"],
            "Price": [
                "10.5",
                "12.993.5",
                "25.00.0",
                "12.99unfound",
                "-3",
                "1e3",
                "1.2.3",
                "nan",
            ],
            "Title": ['"a, ""b""\nc"', "1000", "unfound", '""', 'stray"', '"open'],
            "Timestamp": [
                "202403100230",
                "202402300000",
                "20240310023",
                "202403102400",
            ],
            "URLcheck": ["no", " ", "yes,extra"],
        }

        def sample_field(header: str) -> str:
            options = values_by_header.get(header, ["x", ""])
            default = f"u{self.randrange(6)}" if header == "URL" else options[0]
            return self.choice(options) if self.random() < 0.2 else default

        records = [
            ",".join(map(sample_field, headers))
            for _ in range(self.choice([0, 9, 9, 9, 9]))
        ]
        return [",".join(headers) + self.choice([""] * 9 + ['"']), *records]
