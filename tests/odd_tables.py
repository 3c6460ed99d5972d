"""Small, synthetic edge-case versions of every input table.

Values are sampled from short lists of edge cases, so nulls, ties and duplicates are frequent. Each table is
skewed, with one hot key holding about a third of its rows.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.sources.schemas import SCHEMAS
from tests.workbook_maker import HEADERS, make_workbook

EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    0.005,
    -0.005,
    0.004,
    1.005,
    2.675,
    -2.675,
    0.1,
    0.2,
    19.99,
    40.0,
    100.0,
    100.001,
    1e9 + 0.015,
]
EDGE_CASE_LABELS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\uffff",
    "\U0001f388",
    'x,"y"\n',
    "back\\slash",
    "null",
]
EVENT_NAMES = [
    *["session_start", "purchase"] * 4,
    *["page_view", "select_item", "view_item", "add_to_cart"] * 2,
    *["add_shipping_info", "add_payment_info", "Purchase", "purchase ", ""],
]
INVALID_SHARD_DATES = [
    "",
    "2021011",
    "20201131",
    "2021-01-03",
    "20210103\n",
    " 2021010",
    "２０２１０１０３",
    "00000101",
    "202101031",
]
PAGE_URLS = [
    "https://shop.example",
    "https://shop.example/",
    "https://shop.example/a",
    "https://shop.example/a/",
    "https://shop.example/a\n",
    "http://shop.example/a/b_c-1?x=/d",
    "https://shop.example?q=1",
    "https://shop.example/é.html#top",
    "ftp://shop.example/a",
    "https://shop.example/" + "long/" * 900 + "end",
    "",
]
UTM_PREFIX = "utm_source=platform&utm_medium=cpc&"
CAMPAIGN_TAGS = ["Sale", "sale", "nan", "NaN", "ÉTÉ", "a$b", ""]
URL_ENCODED_CAMPAIGN_TAGS = [
    "a+b%20%2541%zz",
    "cut_%D0",
    "late%FFpush",
    "%f0%9f%8e%88",
    "5%",
]
QUERY_STRINGS = [
    f"{UTM_PREFIX}utm_campaign={tag}"
    for tag in CAMPAIGN_TAGS + URL_ENCODED_CAMPAIGN_TAGS
] + [
    "",
    "UTM_CAMPAIGN=loud",
    "utm_campaign=&utm_campaign=second#top&x=1",
    "\U0001f388" * 35 + "utm_campaign=far",
    "a=1&a=1&b==2&flag&=3",
]
NUMBER_LISTS = [
    "",
    ",",
    "1,2,3",
    " 10 ,9",
    "-1.1,4.1",
    "NaN,1e3,+4,5.,.5,\t6,7\n",
    "-0,0,007",
    "100,100,100",
    "１",
]


def micros(iso_time: str) -> int:
    """Convert an ISO timestamp in UTC to epoch microseconds."""
    return (datetime.fromisoformat(iso_time) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )


def param(key, string_value=None, int_value=None, float_value=None):
    """Build one `event_params` entry."""
    return {
        "key": key,
        "value": {
            "string_value": string_value,
            "int_value": int_value,
            "float_value": float_value,
        },
    }


def event(
    user_id, name, iso_time, session_id=None, medium=None, amount=None, **columns
):
    """Build a nested event row whose shard date matches its timestamp, with `amount` in every monetary field."""
    return {
        "user_pseudo_id": user_id,
        "event_name": name,
        "event_timestamp": micros(iso_time),
        "event_date": iso_time[:10].replace("-", ""),
        "event_params": [param("ga_session_id", int_value=session_id)],
        "traffic_source": {"medium": medium},
        "event_value_in_usd": amount,
        "ecommerce": {"purchase_revenue": amount, "purchase_revenue_in_usd": amount},
        "user_ltv": {"revenue": amount},
        **columns,
    }


def make_arrow_table(name, records) -> pa.Table:
    """Build an Arrow table from records using the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir, tables, files=3) -> str:
    """Write every input table as a directory of Parquet files. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True)
        for file_index in range(files):
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])[file_index::files]),
                path / f"part-{file_index}.parquet",
            )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generate random tables from a seed. `size` is the base row count of the larger tables."""

    def __init__(self, seed, size=1500):
        self.random = random.Random(seed)
        self.size = size

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def pick(self, values):
        return self.maybe(self.random.choice(values))

    def key(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def some(self, factory, max_length):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_length))]
        )

    def many(self, factory, count):
        records = [factory() for _ in range(count)]
        return (
            records
            + [self.random.choice(records) for _ in range(count // 8)]
            + records[:1] * (count // 10)
        )

    def user(self):
        return self.key(
            [
                "hot",
                "",
                "1.1",
                "1.12",
                *EDGE_CASE_LABELS[2:9],
                *(f"u{n}" for n in range(self.size // 5)),
            ]
        )

    def day(self):
        return self.maybe(date(2021, 11, 28) + timedelta(self.random.randint(0, 260)))

    def instant(self):
        boundary_times = [
            "1969-12-31T23:59:59.999999",
            "2020-11-01T06:30",
            "2020-11-01T07:30",
            "2020-12-31T23:59:59.999999",
        ]
        if self.random.random() < 0.1:
            return micros(
                self.random.choice(
                    [*boundary_times, "2021-01-01T00:00", "2021-01-03T00:00"]
                )
            )
        return (
            micros("2020-10-20T00:00") + self.random.randrange(120 * 24) * 3_600_000_000
        )

    def parameters(self):
        entries = [
            param("ga_session_id", self.pick(["3"]), self.pick([3, 23, 5])),
            param(
                "session_engaged",
                self.pick(["0", "1", None]),
                self.pick([0, 1, None]),
                self.pick([1.0, None]),
            ),
            param(
                "engagement_time_msec", int_value=self.pick([0, 7, 1500, -20, 90_000])
            ),
            param("page_location", self.pick(PAGE_URLS)),
            self.pick(
                [
                    {"key": "ga_session_id"},
                    param("ga_session_id", int_value=9),
                    *[param(None, "1")] * 6,
                ]
            ),
        ]
        return self.maybe(
            self.random.sample(entries, self.random.choice([0, 3, 4, 5, 5, 5, 5]))
        )

    def item(self):
        return {
            "item_name": self.pick(EDGE_CASE_LABELS[:5]),
            "quantity": self.pick([0, 1, 2, -1]),
            "price": self.pick(EDGE_CASE_AMOUNTS),
        }

    def web_event(self):
        event_micros = self.instant()
        ingestion_time = datetime(1970, 1, 1) + timedelta(
            self.random.choice([0, 0, 0, 1, 20, -1]), microseconds=event_micros
        )
        mediums = ["cpc", "CPC", "", "(unknown)", "start", "bought", "a > b"]
        return {
            "event_date": self.pick(
                [f"{ingestion_time:%Y%m%d}"] * 90 + INVALID_SHARD_DATES
            ),
            "event_timestamp": self.maybe(event_micros),
            "event_name": self.pick(EVENT_NAMES),
            "event_params": self.parameters(),
            "event_value_in_usd": self.pick(EDGE_CASE_AMOUNTS),
            "user_pseudo_id": self.user(),
            "user_first_touch_timestamp": self.maybe(self.instant()),
            "user_ltv": self.maybe({"revenue": self.pick(EDGE_CASE_AMOUNTS)}),
            "device": self.maybe({"category": self.pick(EDGE_CASE_LABELS[:4])}),
            "geo": self.maybe({"country": self.pick(EDGE_CASE_LABELS)}),
            "traffic_source": self.maybe(
                {
                    "name": self.pick(EDGE_CASE_LABELS[:2]),
                    "medium": self.pick(mediums),
                    "source": self.pick(EDGE_CASE_LABELS[:2]),
                }
            ),
            "ecommerce": self.maybe(
                {
                    "purchase_revenue": self.pick(EDGE_CASE_AMOUNTS),
                    "purchase_revenue_in_usd": self.pick(EDGE_CASE_AMOUNTS),
                }
            ),
            "items": self.some(self.item, 3),
        }

    def payment(self):
        amounts = [
            Decimal(text) for text in ("0", "5", "5", "-5", "9.99", "1234567890.12")
        ]
        return {
            "user_id": self.user(),
            "game_name": self.pick(EDGE_CASE_LABELS[:3]),
            "payment_date": self.day(),
            "revenue_amount_usd": self.pick(amounts),
        }

    def profile(self):
        return {
            "user_id": self.user(),
            "language": self.pick(EDGE_CASE_LABELS[5:9]),
            "has_older_device_model": self.pick([True, False]),
            "age": self.pick([-1, 20, 150]),
        }

    def product_event(self):
        event_time = datetime(2022, 1, 25, tzinfo=timezone.utc) + timedelta(
            hours=self.random.randrange(100 * 24)
        )
        names = [
            "post",
            "post",
            "post",
            "registration",
            "Registration",
            "trial-start",
            "trial_start",
            "first-payment",
        ]
        return {
            "user_id": self.user(),
            "event": self.pick(names),
            "event_timestamp": self.maybe(event_time),
        }

    def ad(self):
        metrics = ("spend", "impressions", "reach", "clicks", "leads", "value")
        return {
            "ad_date": self.pick([date(2021, 1, day) for day in (1, 2, 9)]),
            "url_parameters": self.pick(QUERY_STRINGS),
            "adset_id": self.key([f"s{n}" for n in range(40)]),
            "campaign_id": self.key([f"c{n}" for n in range(2, 8)]),
            "adset_name": self.pick(EDGE_CASE_LABELS[:2]),
            "campaign_name": self.pick(EDGE_CASE_LABELS[:2]),
            **{metric: self.pick([0, 0, 0, 0, 7]) for metric in metrics},
        }

    def card(self):
        return self.key([7_000_000_000 + n for n in range(40)])

    def till_line(self):
        return {
            "date_serial": self.pick(
                [
                    0,
                    -1,
                    2_958_465,
                    2_958_466,
                    2**31 - 1,
                    *(44_370 + n * n for n in range(25)),
                ]
            ),
            "store_nbr": self.key(range(30)),
            "lylty_card_nbr": self.card(),
            "prod_name": self.pick(
                EDGE_CASE_LABELS[:7] + [f"product {n}" for n in range(15)]
            ),
            "prod_qty": self.pick([1, 2, -1]),
            "tot_sales": self.pick(EDGE_CASE_AMOUNTS[:-1]),
        }

    def segment(self):
        return {
            "lylty_card_nbr": self.card(),
            "lifestage": self.pick(EDGE_CASE_LABELS),
            "premium_customer": self.pick(EDGE_CASE_LABELS[:3]),
        }

    def listing(self, row_index):
        return {
            "listing_id": row_index * 3 - 40,
            "description": self.pick(["boring", "Boring", "boring ", "", "fine"]),
            "rating": (
                None
                if row_index % 100 > 40
                else self.pick([1.0, 1.005, 2.25, 2.675, 3.84, 3.85, 5.0])
            ),
            "categories": self.maybe(
                ";".join(
                    self.random.choices(EDGE_CASE_LABELS, k=self.random.randint(0, 4))
                )
            ),
            "review_count": self.pick([-1, 0, 1, 2, 50]),
            "weekly_visits": self.pick(NUMBER_LISTS),
        }

    def till_workbook(self, file_index):
        rows = [
            list(record.values())
            for record in self.many(self.till_line, self.size // 50 + 5)
        ]
        content = make_workbook([HEADERS, *rows], shared_strings=file_index % 2 == 0)
        return {
            "file_name": f"till-{file_index}.xlsx",
            "content": content[:200] if file_index == 3 else content,
        }

    def tables(self):
        size = self.size
        durations = [0.0, -1.0, float("nan"), float("inf"), 99.0, 108.0, 167.0]
        return {
            "web_events": self.many(self.web_event, size),
            "game_payments": self.many(self.payment, size),
            "game_paid_users": self.many(self.profile, size // 4),
            "product_events": self.many(self.product_event, size),
            "social_ads_daily": self.many(self.ad, size),
            "search_ads_daily": self.many(self.ad, size),
            "social_adsets": [
                {"adset_id": f"s{n}", "adset_name": self.pick(EDGE_CASE_LABELS)}
                for n in range(35)
            ],
            "social_campaigns": [
                {
                    "campaign_id": f"c{n}",
                    "campaign_name": self.pick(EDGE_CASE_LABELS[:3]),
                }
                for n in range(7)
            ],
            "store_transactions": self.many(self.till_line, size),
            "store_workbooks": [
                self.till_workbook(file_index) for file_index in range(6)
            ],
            "loyalty_cards": self.many(self.segment, size // 25 + 1),
            "business_listings": [
                self.listing(row_index) for row_index in range(size // 4)
            ],
            "events": self.many(
                lambda: {
                    "event_id": self.random.randrange(50),
                    "value": self.pick(durations),
                },
                size // 4,
            ),
        }
