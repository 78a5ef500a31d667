"""Small feeds of edge-case rows: nulls, duplicates, ties, boundary values, poles and the antimeridian.

All names, tax ids and addresses here are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from routeledger.sources.schemas import RESENT_FEEDS

NAN = math.nan
INFINITY = math.inf
INT_MAX = 2**31 - 1
BIG_ID = 2**60

# Maps each area id to the (lat, lng) of its south-west corner.
AREA_ORIGINS = {
    1: (-12.05, -77.04),
    2: (-0.004, -0.004),
    3: (64.0, 179.99),
    -4: (89.985, 20.0),
    BIG_ID: (40.0, 3.0),
}


def generate_edge_case_feeds(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stops = _generate_stops(rng)
    feeds = {
        "route_stops": stops,
        "road_edges": _generate_edges(rng),
        "route_candidates": _generate_candidates(rng, stops),
    }
    feeds |= _generate_master_data(rng) | _generate_transactions(rng)
    for name in RESENT_FEEDS:
        feeds[name] += rng.choices(feeds[name], k=len(feeds[name]) // 8)
        rng.shuffle(feeds[name])
    return feeds


def _sample_with_outliers(
    rng: Random, default: object, *outliers: object, odds: float = 0.08
) -> object:
    return rng.choice(outliers) if rng.random() < odds else default


def _offset_position(
    area_id: int, north_m: float, east_m: float
) -> tuple[float, float]:
    lat, lng = AREA_ORIGINS[area_id]
    lng += east_m / 111_000 / math.cos(math.radians(lat))
    return min(lat + north_m / 111_000, 89.9999), (lng + 180) % 360 - 180


def _generate_edges(rng: Random) -> list[tuple]:
    """Generate road grids with mostly equal edge lengths, so shortest paths tie. Node ids overlap across areas."""
    edges = [(77, 1, 2, 0, 5.0, 5.0, 5.0, 5.001, 100.0, "footway", None)]
    for area_id in AREA_ORIGINS:
        cells = [(row, column) for row in range(6) for column in range(8)]
        node_ids = dict(
            zip(cells, rng.sample([*range(-5, 60), BIG_ID], len(cells)), strict=True)
        )
        positions = {
            cell: _offset_position(
                area_id,
                cell[0] * 250 + rng.random() * 40,
                cell[1] * 450 + rng.random() * 40,
            )
            for cell in cells
        }
        positions[2, 2] = positions[2, 3]
        for src in cells:
            for dst in cells:
                grid_distance = abs(src[0] - dst[0]) + abs(src[1] - dst[1])
                if rng.random() >= {0: 0.05, 1: 0.66}.get(grid_distance, 0):
                    continue
                for edge_key in range(_sample_with_outliers(rng, 1, 2, 3)):
                    lat = _sample_with_outliers(
                        rng,
                        positions[src][0],
                        None,
                        NAN,
                        91.0,
                        positions[src][0] - 1e-6,
                        odds=0.05,
                    )
                    length = _sample_with_outliers(
                        rng,
                        400.0,
                        0.0,
                        0.0,
                        800.0,
                        399.9996,
                        412.345,
                        -1.0,
                        NAN,
                        INFINITY,
                        None,
                        odds=0.25,
                    )
                    highway = _sample_with_outliers(
                        rng,
                        "residential",
                        "primary",
                        "primary",
                        "Footway",
                        "",
                        "service",
                        None,
                        odds=0.25,
                    )
                    speed_limit = (
                        None
                        if area_id == 2 or highway == ""
                        else rng.choice([30.0, 50.0, None, None, 0.0, NAN, INFINITY])
                    )
                    edges.append(
                        (
                            area_id,
                            node_ids[src],
                            node_ids[dst],
                            edge_key,
                            lat,
                            positions[src][1],
                            *positions[dst],
                            length,
                            highway,
                            speed_limit,
                        )
                    )
    return edges


def _generate_stops(rng: Random) -> list[tuple]:
    stops = []
    for route_id, stop_count in enumerate(
        [1, 2, 2, 3, 4, 4, 5, 6, 7, 8, 9, 12, 13, 14, 6, 5, 7, 70], start=-2
    ):
        area_id = list(AREA_ORIGINS)[route_id % len(AREA_ORIGINS)]
        stop_ids = (
            range(stop_count)
            if route_id % 2
            else sorted(rng.sample([-INT_MAX, *range(-20, 99), INT_MAX], stop_count))
        )
        for stop_id in stop_ids:
            position = _offset_position(
                area_id, rng.random() * 1300, rng.random() * 3200
            )
            position = _sample_with_outliers(
                rng,
                position,
                _offset_position(area_id, 500, 480 + rng.random() * 20),
                AREA_ORIGINS[area_id],
                odds=0.3,
            )
            position = _sample_with_outliers(
                rng, position, (0.0, 0.0), (-position[0], position[1]), odds=0.02
            )
            name = _sample_with_outliers(
                rng,
                f"Stop {stop_id}",
                None,
                "",
                ' Gate "B"\\2 ♻ ',
                "two\nlines",
                "100%s",
                odds=0.3,
            )
            stops.append(
                (
                    route_id,
                    stop_id,
                    _sample_with_outliers(rng, area_id, None, 77, 999),
                    name,
                    *position,
                    _random_dms_coordinates(rng),
                )
            )
    edge_case_routes = {
        100: [(1.0, 1.0), (None, 1.0), (1.0, 1.1)],
        101: [(1.0, 1.0), (NAN, 1.0)],
        102: [(1.0, 1.0), (1.0, 180.5)],
        103: [(-12.05, -77.04)] * 4,
        104: [(10.0, 20.0), (-10.0, -160.0), (90.0, 0.0), (0.0, 180.0), (-90.0, 7.0)],
        BIG_ID: [
            (0.0, 179.0),
            (0.0, -180.0),
            (89.99995, 100.0),
            (0.0, -179.99995),
            (0.0, -179.0),
        ],
    }
    for route_id, positions in edge_case_routes.items():
        stops += [
            (route_id, stop_id, 1, None, *position, None)
            for stop_id, position in enumerate(positions)
        ]
    return stops


def _random_dms_coordinates(rng: Random) -> str | None:
    return rng.choice(
        [
            None,
            "",
            "12°03'00\"S 77°02'24.0\"W",
            " 12° 3′ 1.4″s 077°2'24\"w",
            "12°03'01.5\"S 77°02'24\"W",
            "90°0'0\"N180°0'0\"E",
            "90°0'0.1\"N 0°0'0\"E",
            "12°60'00\"S 77°02'24\"W",
            "12°03'60\"S 77°02'24\"W",
            "12°03'00.\"S 77°02'24\"W",
            "12°03'00\"W 77°02'24\"S",
            "12°03'00\"S 77°02'24\"W\n",
            "12°03'00\"ſ 77°02'24\"W",
            "١٢°03'00\"S 77°02'24\"W",
        ]
    )


def _generate_candidates(rng: Random, stops: list[tuple]) -> list[tuple]:
    candidates = [(555, 1, 0, [1])]
    for route_id in sorted({stop[0] for stop in stops} - {5}):
        stop_ids = sorted(stop[1] for stop in stops if stop[0] == route_id)
        orderings = [rng.sample(stop_ids[1:-1], len(stop_ids[1:-1])) for _ in range(9)]
        for generation in rng.sample(
            [*range(1, 12), 50, 62, 70, 100, 299, 300], rng.choice([1, 2, 3, 14])
        ):
            for cand_id in rng.sample(
                [*range(8), 5000, 9000, INT_MAX], rng.choice([1, 2, 3, 4, 7])
            ):
                ordering = rng.choice(orderings)
                visits = _sample_with_outliers(
                    rng,
                    ordering,
                    None,
                    [],
                    ordering[1:],
                    ordering * 2,
                    [*ordering, None],
                    [stop_ids[0], *ordering],
                    odds=0.15,
                )
                candidates.append((route_id, generation, cand_id, visits))
    return candidates


def _generate_master_data(rng: Random) -> dict[str, list[tuple]]:
    legal_names = [
        "Botánica Ñandú S.A.",
        "BOTANICA NANDU SA",
        "Botanica Nandu SAC",
        "Botanika Nandu SAC",
        "abcdefghi",
        "abcdefghj",
    ]
    legal_names += [
        "abcdefghij",
        "bacdefghij",
        "abcdefghijk",
        "---",
        "",
        None,
        "x" * 150 + " ",
        "x" * 151,
        "📦" * 150,
    ]
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2024-1-05",
        "2024-01-05 ",
        "2024-13-01",
        None,
    ]
    vendors = [
        (
            vendor_id,
            _sample_with_outliers(
                rng,
                f"{vendor_id % 10**10:011d}",
                "00000000001",
                "00000000002 ",
                " 0000000003",
                "12345",
                " ",
                None,
                odds=0.25,
            ),
            _sample_with_outliers(
                rng, f"Supplier {rng.getrandbits(40):x}", *legal_names, odds=0.5
            ),
            rng.choice([None, "Trade", ""]),
            None,
            _sample_with_outliers(rng, "123456789", "123456789  ", "1234567890"),
            "desk@@example.org",
            None,
            _sample_with_outliers(
                rng,
                rng.choice(["Contado", "Credito 15 dias", "Credito 60 dias", None]),
                "contado",
                "Credito 90 dias",
            ),
            _sample_with_outliers(rng, True, False, False, None, odds=0.25),
            _sample_with_outliers(rng, "2020-05-17", *date_strings, odds=0.25),
        )
        for vendor_id in [*range(1, 60), BIG_ID]
    ]
    contacts = [
        (
            contact_id,
            _random_foreign_key(rng, 30),
            _sample_with_outliers(rng, "Ana", None, "n" * 101),
            None,
            None,
            "1",
            None,
            rng.choice([True, False, None]),
        )
        for contact_id in range(1, 60)
    ]
    skus = [
        (
            sku_id,
            sku_id % 4,
            _sample_with_outliers(rng, "Salve", None),
            sku_id % 3,
            "Brand",
            _sample_with_outliers(rng, "Box", None),
            _sample_with_outliers(rng, 12, None),
            "units",
        )
        for sku_id in range(1, 13)
    ]
    lots = [
        (
            lot_id,
            _random_foreign_key(rng, 12),
            _random_lot_no(rng),
            _random_expiry_date(rng),
            None,
            _sample_with_outliers(rng, lot_id, None, 0, -3, 2**40, odds=0.3),
        )
        for lot_id in range(1, 31)
    ]
    users = [(1, "Ana", "Paz"), (2, None, "Paz"), (3, " Ana ", ""), (4, "Ana", None)]
    return {
        "vendor_master": vendors,
        "vendor_contacts": contacts,
        "sku_catalog": skus,
        "stock_lots": lots,
        "staff_users": users,
    }


def _generate_transactions(rng: Random) -> dict[str, list[tuple]]:
    orders = []
    order_lines = []
    receipts = []
    receipt_lines = []
    statuses = ["Pendiente", "Aprobada", "Recibida", "Recibida parcial", "Anulada"]
    for order_id in [*range(1, 150), BIG_ID]:
        issue_date = date(2026, 7, 1) - timedelta(
            days=rng.choice([0, 1, 30, 31, 90, 91, 92, 121, 181, 182, 200, 400, 560])
        )
        expected_date = _sample_with_outliers(
            rng,
            issue_date + timedelta(days=rng.choice([0, 0, 1, 10])),
            None,
            issue_date - timedelta(days=1),
        )
        amount = _sample_with_outliers(
            rng,
            Decimal(0),
            None,
            Decimal("1.50"),
            Decimal("9999999999.99"),
            Decimal(-(10**10)),
            odds=0.2,
        )
        status = _sample_with_outliers(
            rng, rng.choice(statuses), None, "anulada", "Anulada "
        )
        note = _sample_with_outliers(rng, None, "📦" * 300, "n" * 301)
        document_no = _sample_with_outliers(
            rng, f"PO-{order_id % 1000}", "PO-1", "po-1", None
        )
        foreign_keys = _random_foreign_key(rng, 14), _random_foreign_key(rng, 4)
        orders.append(
            (
                order_id,
                document_no,
                _sample_with_outliers(rng, issue_date, None),
                expected_date,
                status,
                note,
                amount,
                Decimal(0),
                amount,
                *foreign_keys,
            )
        )
        line_ids = range(
            len(order_lines) + 1, len(order_lines) + rng.choice([1, 2, 4, 5, 7])
        )
        for line_id in line_ids:
            qty_received = _sample_with_outliers(
                rng, rng.choice([0, 1]), None, -1, 50, -INT_MAX
            )
            order_lines.append(
                (
                    line_id,
                    _sample_with_outliers(rng, order_id, None, 999, odds=0.04),
                    _random_foreign_key(rng, 12),
                    _random_quantity(rng),
                    qty_received,
                    _random_price(rng),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 3])):
            receipt_id = len(receipts) + 1
            receipt_date = issue_date + timedelta(
                days=rng.choice([-1, 0, 1, 10, 90, 91])
            )
            received_at = _sample_with_outliers(
                rng,
                datetime.combine(
                    receipt_date, rng.choice([time.min, time(2, 30), time.max])
                ),
                None,
            )
            document_no = _sample_with_outliers(rng, f"GR-{receipt_id}", "GR-1", None)
            invoice_no = rng.choice(["f-001", "F 001", "F001ñ", "F002", "--", "", None])
            status = _sample_with_outliers(
                rng,
                rng.choice(["Completa", "Parcial", "Con observacion"]),
                "parcial",
                None,
            )
            receipts.append(
                (
                    receipt_id,
                    _sample_with_outliers(rng, order_id, None, 999, 1),
                    document_no,
                    received_at,
                    invoice_no,
                    None,
                    status,
                    _random_foreign_key(rng, 4),
                )
            )
            for line_id in line_ids:
                parent_ids = _sample_with_outliers(
                    rng, receipt_id, None, 999
                ), _sample_with_outliers(rng, line_id, None, 9999, 1)
                made_on = _sample_with_outliers(
                    rng,
                    date(2025, 1, 1),
                    None,
                    date(2026, 7, 1),
                    date(2026, 7, 2),
                    odds=0.3,
                )
                lot_fields = (
                    _random_lot_no(rng),
                    _random_expiry_date(rng),
                    made_on,
                    rng.choice([None, _random_foreign_key(rng, 30)]),
                )
                receipt_lines.append(
                    (
                        len(receipt_lines) + 1,
                        *parent_ids,
                        _random_quantity(rng),
                        _random_price(rng),
                        *lot_fields,
                    )
                )
    return {
        "purchase_orders": orders,
        "order_lines": order_lines,
        "receipts": receipts,
        "receipt_lines": receipt_lines,
    }


def _random_foreign_key(rng: Random, max_id: int) -> int | None:
    return _sample_with_outliers(rng, rng.randint(1, max_id), None, 99_999, odds=0.05)


def _random_quantity(rng: Random) -> int | None:
    return _sample_with_outliers(rng, rng.choice([1, 5, 10]), None, 0, -5, INT_MAX)


def _random_price(rng: Random) -> Decimal | None:
    return _sample_with_outliers(
        rng,
        Decimal(rng.choice(["0.25", "1.50", "1.75"])),
        None,
        Decimal(0),
        Decimal(-1),
        Decimal("999999.99"),
    )


def _random_lot_no(rng: Random) -> str | None:
    return _sample_with_outliers(
        rng,
        rng.choice(["A-1", "B-2"]),
        " a-1 ",
        "ñ-1",
        "Ñ-1",
        "\tA-1",
        " ",
        None,
        "L" * 51,
        odds=0.3,
    )


def _random_expiry_date(rng: Random) -> date | None:
    return _sample_with_outliers(
        rng,
        date(2026, 7, 1) + timedelta(days=rng.choice([1, 180, 181])),
        None,
        date(2026, 7, 1),
        date(2026, 1, 1),
        odds=0.2,
    )
