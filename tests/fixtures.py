"""Small raw-sales inputs built by the tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starling.model import RAW_NAMES, raw_ddl


def raw_row(**values):
    row = {name: None for name in RAW_NAMES}
    row.update(values)
    row.setdefault("src_file", "f1.csv")
    row.setdefault("loaded_at", dt.datetime(2021, 6, 1))
    return row


def raw_frame(spark, rows):
    names = list(RAW_NAMES) + ["src_file", "loaded_at"]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], raw_ddl())


def golden_rows():
    """The six-row fixture: row 2's first name has a space on each side; rows 4 and 5 are identical."""

    def sale(id_, cust, first, country, store, city, scountry, prod, pname, cat, price, rating, reviews, sup, supc, day, q, total):
        return raw_row(
            id=id_,
            sale_customer_id=cust,
            customer_first_name=first,
            customer_country=country,
            store_name=store,
            store_city=city,
            store_country=scountry,
            sale_product_id=prod,
            product_name=pname,
            product_category=cat,
            product_price=Decimal(price),
            product_rating=None if rating is None else Decimal(rating),
            product_reviews=reviews,
            supplier_name=sup,
            supplier_country=supc,
            sale_date=day,
            sale_quantity=q,
            sale_total_price=Decimal(total),
        )

    d = dt.date
    return [
        sale(1, 1, "Ann", "FR", "North", "Lyon", "FR", 10, "Leash", "Gear", "10.00", "4.50", 100, "Acme", "US", d(2021, 1, 5), 2, "20.00"),
        sale(2, 1, " Ann ", "FR", "North", "Lyon", "FR", 10, "Leash", "Gear", "10.00", "4.50", 100, "Acme", "US", d(2021, 1, 20), 1, "10.01"),
        sale(3, 2, "Bo", "FR", "South", "Lyon", "FR", 10, "Leash", "Gear", "10.00", "4.50", 100, "Bolt", "US", d(2021, 2, 1), 3, "30.01"),
        sale(1, 3, "Cy", None, "East", None, "DE", 20, "Kibble", "Food", "5.00", None, 7, "Core", None, d(2021, 4, 10), 4, "20.00"),
        sale(1, 3, "Cy", None, "East", None, "DE", 20, "Kibble", "Food", "5.00", None, 7, "Core", None, d(2021, 4, 10), 4, "20.00"),
        sale(4, 1, "Di", "DE", "North", "Lyon", "FR", 30, "Ball", "Toy", "2.50", "1.00", 100, "Acme", "US", d(2022, 1, 3), 1, "2.50"),
    ]
