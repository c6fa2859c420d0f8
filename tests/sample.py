"""Valid synthetic data for a retail chain, small enough to compute the expected reports by hand.

Covers two stores in one city, duplicate product and promotion names, ties, a negative margin, zero
revenue, sales without an inventory snapshot, and stock levels on both sides of each threshold.
"""

SAMPLE = {
    "stores": [
        (1, "North Gate", "Aria", "N", "mall"),
        (2, "South Gate", "Aria", "N", "street"),
        (3, "Harbour", "Brill", "S", "mall"),
        (4, "Ёлка", "Cove", "S", "street"),
    ],
    "products": [
        (1, "A-1", "Cap", "Hats", "Kite", "4.00"),
        (2, "A-2", "Cap", "Hats", "Lark", "5.00"),
        (3, "A-3", "Beret", "Hats", "Kite", "6.00"),
        (4, "A-4", "Boot", "Shoes", "Lark", "30.00"),
        (5, "A-5", "Clog", "Shoes", "Kite", "70.00"),
        (6, "A-6", "Pin", "Gifts", "Lark", "1.00"),
        (7, "A-7", "Mule", "Shoes", "Kite", "10.00"),
    ],
    "promotions": [
        (1, "Launch", "2024-01-30", "2024-01-31", "10.00"),
        (2, "Launch", "2024-02-29", "2024-02-29", "0.00"),
        (3, "Unused", "2024-03-01", "2024-03-31", "100.00"),
    ],
    "store_sales": [
        (1, "2024-01-31", 1, 1, 5, "10.00", 1),
        (2, "2024-01-31", 1, 1, 4, "10.00", 1),
        (3, "2024-01-31", 2, 2, 3, "10.00", None),
        (4, "2024-02-01", 1, 3, 8, "10.00", None),
        (5, "2024-02-29", 2, 4, 1, "60.00", 2),
        (6, "2024-02-29", 1, 5, 1, "60.00", 2),
        (7, "2024-02-29", 1, 7, 1, "20.01", 2),
        (8, "2024-02-01", 3, 6, 2, "0.00", None),
        (9, "2024-02-01", 3, 6, 1, "0.00", None),
        (10, "2024-03-01", 1, 1, 1, "10.00", 1),
    ],
    "inventory_snapshots": [
        (1, "2024-01-31", 1, 1, 8),
        (2, "2024-02-01", 1, 3, 15),
        (3, "2024-02-29", 2, 4, 1),
        (4, "2024-02-29", 1, 5, 10),
        (5, "2024-02-29", 1, 7, 11),
        (6, "2024-03-01", 1, 1, 2),
        (7, "2024-02-29", 4, 1, 0),
    ],
}


def sample_with(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the sample data with extra rows appended, keyed by table name."""
    return {
        name: [*SAMPLE.get(name, []), *extra_rows.get(name, [])]
        for name in {*SAMPLE, *extra_rows}
    }
