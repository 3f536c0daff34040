"""Plain Python versions of the planning reports, order by order, for comparison."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter, deque
from decimal import ROUND_HALF_UP, Decimal

from dropgrid.sources.tables import SCHEMAS, load_tables

MINUTE = dt.timedelta(minutes=1)


def rounded(value: Decimal) -> int:
    return int(value.quantize(Decimal(1), ROUND_HALF_UP))


def prep_minutes(order_id: int) -> int:
    h = int(hashlib.md5(str(order_id).encode()).hexdigest()[:8], 16)
    h -= 2**32 if h >= 2**31 else 0
    return 5 + (abs(h) % 11) * (1 if h >= 0 else -1)


class City:
    """The tables of a folder as plain rows; `orders` are distinct, of known warehouses and to known cells."""

    def __init__(self, spark, folder: str):
        t = load_tables(spark, folder)
        rows = {name: list(dict.fromkeys(map(tuple, getattr(t, name).collect()))) if name != "disruptions" else getattr(t, name).collect() for name in SCHEMAS}
        self.homes = {w[0]: (rounded(w[3]), rounded(w[2])) for w in rows["warehouses"]}
        self.cells = {c[0]: (c[1], c[2]) for c in rows["grid_cells"]}
        self.statuses = {c[0]: c[3] for c in rows["grid_cells"]}
        self.disruptions = rows["disruptions"]
        self.vehicles = {}
        for v in sorted(rows["vehicles"]):
            self.vehicles.setdefault(v[1], []).append(v[0])
        self.all_orders = rows["delivery_orders"]
        self.orders = [o for o in self.all_orders if o[2] in self.homes and o[3] in self.cells]

    def km(self, a: tuple[int, int], b: tuple[int, int]) -> int:
        return abs(a[0] - b[0]) + abs(a[1] - b[1])


def simulate_fleet(city: City) -> set[tuple]:
    free = {v: (dt.datetime.min, v) for fleet in city.vehicles.values() for v in fleet}
    out = set()
    for order, created, home, cell, *_ in sorted(city.orders, key=lambda o: (o[1], o[0])):
        if home in city.vehicles:
            vehicle = min(city.vehicles[home], key=free.get)
            way = 2 * city.km(city.homes[home], city.cells[cell]) * MINUTE
            depart = max(created + prep_minutes(order) * MINUTE, free[vehicle][0])
            free[vehicle] = depart + 2 * way, vehicle
            out.add((order, home, vehicle, depart, depart + way, depart + way - created <= 45 * MINUTE))
    return out


def road_detours(city: City, as_of: dt.datetime) -> set[tuple]:
    closed = {c for d in city.disruptions if d.event_type == "route_closed" and d.starts_at <= as_of <= d.ends_at for c in d.affected_cells or []}
    free = {city.cells[c] for c, status in city.statuses.items() if status.strip(" ").lower() == "open" and c not in closed}
    out, ways = set(), {}
    for (home, cell), n in Counter((o[2], o[3]) for o in city.orders).items():
        if home not in ways:
            steps, queue = {city.homes[home]: 0}, deque([city.homes[home]])
            while queue:
                x, y = queue.popleft()
                for to in (x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1):
                    if to in free and to not in steps:
                        steps[to] = steps[x, y] + 1
                        queue.append(to)
            ways[home] = steps
        out.add((home, cell, n, city.km(city.homes[home], city.cells[cell]), ways[home].get(city.cells[cell])))
    return out


def place_depots(city: City, depots: int) -> list[tuple]:
    demand = Counter(city.cells[o[3]] for o in city.all_orders if o[3] in city.cells)
    near = {at: min(city.km(at, home) for home in city.homes.values()) for at in demand}
    out = []
    for step in range(1, depots + 1):
        gain = lambda cell: sum(n * max(0, near[at] - city.km(at, city.cells[cell])) for at, n in demand.items())
        saved, cell = max(((gain(cell), -cell) for cell in city.cells), default=(0, 0))
        if not saved:
            break
        near = {at: min(km, city.km(at, city.cells[-cell])) for at, km in near.items()}
        out.append((step, -cell, *city.cells[-cell], saved, sum(n * near[at] for at, n in demand.items())))
    return out


def plan_tours(city: City, capacity: int) -> set[tuple]:
    waves, out = {}, set()
    for o in city.orders:
        waves.setdefault((o[2], o[1].replace(minute=o[1].minute // 15 * 15, second=0, microsecond=0)), []).append(o)
    for (home, at), left in waves.items():
        tour = 0
        while left:
            tour, stop, load, here = tour + 1, 0, 0, city.homes[home]
            while fits := [o for o in left if not stop or load + (o[4] or 0) <= capacity]:
                nearest = min(fits, key=lambda o: (city.km(here, city.cells[o[3]]), o[0]))
                left.remove(nearest)
                stop, load, leg = stop + 1, load + (nearest[4] or 0), city.km(here, city.cells[nearest[3]])
                here = city.cells[nearest[3]]
                out.add((nearest[0], home, at, tour, stop, leg))
    return out
