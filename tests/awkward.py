"""Synthetic extracts for a small retail chain, with worst-case data quality.

Values are sampled from short lists, so ties, name collisions and duplicates are common. Every non-id column
contains nulls, and numeric columns include the boundary values of their types.
"""

from random import Random

from tests.support import day

INT32_MAX = 2**31 - 1

# The malformed strings below are synthetic test data.
CITIES = ["Aria", "Aria", "aria", "Aria ", "Брилль", "Брилль", "", "c" * 81]
NAMES = [
    "Cap",
    "Cap",
    " CAP ",
    "Boot",
    "Ёлка",
    "Е\u0308лка",
    "",
    'a "quoted", name\\',
    "two\nlines\r\nthree\r",
    "\\N",
    "👗" * 120,
    "n" * 121,
]
VALID_DATES = ["2026-04-01", " 2026-04-02 ", "2026-01-05", "2025-12-31", "2024-02-29"]
INVALID_DATES = [
    "2026-02-30",
    "0000-01-01",
    "2026-4-1",
    "2026-04-01\n",
    "2026-04-01T00:00",
    "",
    "вчера",
    None,
]
VALID_QUANTITIES = ["1", "+5", " 007 ", "12", str(INT32_MAX), "0" * 30 + "3"]
INVALID_QUANTITIES = [
    "0",
    "-0",
    "-1",
    str(INT32_MAX + 1),
    "9" * 45,
    "1.0",
    "1e3",
    "\t1",
    "١",
    "",
    None,
]
VALID_PRICES = [
    "10",
    "+10.5",
    " 0010.505 ",
    "0",
    "-0.004",
    "9999999999.994",
    "1.004999999999999999999",
]
INVALID_PRICES = [
    "-0.005",
    "9999999999.995",
    "9" * 45,
    "1,50",
    ".5",
    "5.",
    "1e2",
    "NaN",
    "",
    None,
]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all eight extracts, keyed by table name."""
    rng = Random(seed)

    def pick(common, rare=(None,), rare_prob=0.05):
        return rng.choice(list(rare if rng.random() < rare_prob else common))

    def pick_store_id(rare_prob=0.05):
        return pick([1, 1, 1, 1, 1, 2, 2, *range(3, 13)], [None, 99], rare_prob)

    def pick_product_id(rare_prob=0.05):
        return pick([1, 2, 3] * 12 + list(range(4, 41)), [None, 999], rare_prob)

    def pick_promo_id(rare_prob=0.05):
        return pick([None] * 12 + list(range(1, 13)), [77], rare_prob)

    def pick_business_date():
        return pick(map(day, range(-10, 90)), [None, day(-360), day(-340), day(-300)])

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20

    def make_batched_rows(n_lines, make_row):
        line_ids = rng.sample(range(1, 5 * n_lines), n_lines)
        return [
            (line_id, rng.randint(1, n_lines // 2), *make_row()) for line_id in line_ids
        ]

    def pick_raw_value(valid, invalid):
        return pick(valid, invalid, 0.08)

    def make_promotion(promo_id):
        start = rng.randint(-10, 80)
        name = pick(["Launch", "launch", "Sale", "Без промо", "p" * 121], rare_prob=0.1)
        dates = pick([day(start)], rare_prob=0.1), pick(
            [day(start + n) for n in (-2, 0, 6, 6, 20, 20)], rare_prob=0.1
        )
        return (
            promo_id,
            name,
            *dates,
            pick(["0", "10", "33.33", "100"], [None, "-5", "100.01"], 0.2),
        )

    def make_product(product_id):
        sku = pick(
            [f"A-{product_id}"],
            [None, "", "A-1", "a-2 ", f"A-{product_id - 1}", "s" * 41],
            0.3,
        )
        cost = pick(["4", "4", "7.35"], [None, "0", "-1", "9999999999.99"], 0.25)
        return (
            product_id,
            sku,
            pick(NAMES),
            pick(["Hats", "hats", "Shoes"], rare_prob=0.1),
            pick(["Kite", "Kite", ""]),
            cost,
        )

    def make_sale(sale_id):
        qty = pick([1, 1, 2, 5], [None, 0, -3, INT32_MAX, -INT32_MAX - 1], 0.08)
        price = pick(
            ["10", "10", "19.99", "0.01"], [None, "0", "-10", "9999999999.99"], 0.08
        )
        return (
            sale_id,
            pick_business_date(),
            pick_store_id(),
            pick_product_id(),
            qty,
            price,
            pick_promo_id(),
        )

    def make_snapshot(snapshot_id):
        stock = pick(
            [0, 0, 1, 3, 10, 11, 15], [None, -2, 16, INT32_MAX, -INT32_MAX - 1]
        )
        return (
            snapshot_id,
            pick_business_date(),
            pick_store_id(),
            pick_product_id(),
            stock,
        )

    def make_incoming_sale():
        store_product_key = pick_store_id(0.02), pick_product_id(0.02)
        measures = pick_raw_value(VALID_QUANTITIES, INVALID_QUANTITIES), pick_raw_value(
            VALID_PRICES, INVALID_PRICES
        )
        return (
            pick_raw_value(VALID_DATES, INVALID_DATES),
            *store_product_key,
            *measures,
            pick_promo_id(0.02),
        )

    def make_incoming_snapshot():
        return (
            pick_raw_value(VALID_DATES, INVALID_DATES),
            pick_store_id(0.02),
            pick_product_id(0.02),
            pick_raw_value(VALID_QUANTITIES, INVALID_QUANTITIES),
        )

    def make_incoming_product():
        sku = pick_raw_value(
            [f"A-{n}" for n in range(20, 160)], [None, "", "A-1", "a-50", "s" * 41]
        )
        return (
            sku,
            pick_raw_value(NAMES[:-1], [None, NAMES[-1]]),
            "Hats",
            pick(["Kite", ""]),
            pick_raw_value(VALID_PRICES, INVALID_PRICES),
        )

    stores = [
        (
            n,
            pick(["Gate", "Пассаж"]),
            pick(CITIES, rare_prob=0.1),
            pick("NS", rare_prob=0.1),
            "mall",
        )
        for n in range(2, 14)
    ]
    return {
        "stores": [(1, "Gate", "Aria", "N", "mall"), *stores],
        "products": [
            (1, "A-1", "Cap", "Hats", "Kite", "4"),
            *map(make_product, range(2, 44)),
        ],
        "promotions": list(map(make_promotion, range(1, 14))),
        "store_sales": add_duplicates(
            list(map(make_sale, rng.sample(range(-50, 9000), 3000)))
        ),
        "inventory_snapshots": add_duplicates(
            list(map(make_snapshot, rng.sample(range(9000), 2500)))
        ),
        "incoming_sales": make_batched_rows(300, make_incoming_sale),
        "incoming_snapshots": make_batched_rows(400, make_incoming_snapshot),
        "incoming_products": make_batched_rows(300, make_incoming_product),
    }
