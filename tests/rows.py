"""Small order-line tables built by the tests, odd rows included. All names and values are made up."""

import datetime as dt

from retail_kpi.schema import ORDER_LINE_SCHEMA

D = dt.date
TS = dt.datetime


def line(row_id, order_id="A", order_date=D(2024, 1, 31), ship_date=D(2024, 2, 2), ship_mode="Ground",
         customer="Zoë Ray", segment="Consumer", region="East", city="Brightwater", category="Electronics",
         sub_category="Cables", product="P1", quantity=2, discount=0.0, sales=100.0, profit=25.0,
         extract_ts=TS(2024, 2, 1, 10, 0, 0)):
    return (row_id, order_id, order_date, ship_date, ship_mode, customer, segment, region, city, category,
            sub_category, product, quantity, discount, sales, profit, extract_ts)


def edge_lines():
    """Copies, re-sends, NaN, nulls, invalid rows, band edges and a margin tie."""
    return [
        line(1),
        line(1),                                                       # exact copy: dropped
        line(2),                                                       # same values, other id: kept
        line(3, "B", D(2024, 2, 29), D(2024, 2, 29), "Same Day", segment="Corporate", region="West",
             city="Redcliff", category="Furnishings", sub_category="Seating", product='C1, "tall"',
             quantity=1, discount=0.15, sales=200.0, profit=10.0),
        line(4, "C", D(2024, 12, 30), D(2025, 1, 5), customer="Bo Li", region="West", city="Redcliff",
             category="Furnishings", sub_category="Desks", product="T1", quantity=3, discount=0.30,
             sales=300.0, profit=-30.0),
        line(5, "C", D(2024, 12, 30), D(2025, 1, 5), customer="Bo Li", region="West", city="Redcliff",
             category="Furnishings", sub_category="Desks", product="T2", quantity=1, discount=0.31,
             sales=50.0, profit=-30.0),
        line(6, "D", D(2024, 4, 1), D(2024, 3, 30), "Two Day", "Cy Roy", "Small Business", "South", "Saltmarsh",
             "Stationery", "Pens", "A1", 1, None, 40.0, None),
        line(7, "E", D(2024, 4, 2), None, "Two Day", "Cy Roy", "Small Business", "South", "Saltmarsh",
             "Stationery", "Folders", "R1", 1, 0.1, 32.0, 1.0),
        line(8, "F", sales=0.0, profit=0.0),                          # invalid: zero sales
        line(9, "F", quantity=0),                                      # invalid: zero quantity
        line(10, "F", sales=float("nan")),                             # invalid: NaN sales
        line(11, "F", quantity=None),                                  # invalid: missing quantity
        line(4, "C", D(2024, 12, 30), D(2025, 1, 5), customer="Bo Li", region="West", city="Redcliff",
             category="Furnishings", sub_category="Desks", product="T1", quantity=3, discount=0.30,
             sales=300.0, profit=-25.0, extract_ts=TS(2024, 12, 31, 9, 0, 0)),  # re-send with new profit
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)
