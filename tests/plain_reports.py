"""Plain Python versions of the account reports, from collected rows."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

SALES = {"get_coupon": 0, "submit_order": 1, "pay": 2}


def moment(text):
    try:
        found = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return found if str(found) == text else None


def brushed_items(clean, flagged):
    found = defaultdict(lambda: [0] * 6)
    for r in clean:
        if r.event_type in SALES:
            counts = found[r.dt, r.item_id]
            counts[SALES[r.event_type]] += 1
            counts[3 + SALES[r.event_type]] += (r.dt, r.user_id) in flagged
    return [(*key, *counts) for key, counts in found.items()]


def ring_coupons(claims, rings):
    ring_of = {r.user_id: r for r in rings}
    by = defaultdict(Counter)
    for user, _, item in {c for c in claims if c[2]}:
        if user in ring_of:
            by[ring_of[user].ring_id, item][user] += 1
    sizes = {r.ring_id: r.accounts for r in rings}
    return [(*key, len(n), sum(n.values()), sizes[key[0]]) for key, n in by.items() if len(n) > 1]


def risk_spread(pairs, rings, flagged):
    """Risks after many more rounds than needed, and contacts by all pairs."""
    devices, users = defaultdict(set), defaultdict(set)
    for user, device in pairs:
        devices[user].add(device)
        users[device].add(user)
    members = defaultdict(set)
    for r in rings:
        members[r.ring_id].add(r.user_id)
    found = {}
    for ring in members.values():
        if not ring & flagged:
            continue
        risk = {u: float(u in flagged) for u in ring}
        for _ in range(200):
            value = {d: sum(risk[u] for u in users[d]) / len(users[d]) for d in {d for u in ring for d in devices[u]}}
            risk = {u: 1.0 if u in flagged else sum(value[d] for d in devices[u]) / len(devices[u]) / 2 for u in ring}
        for u in ring - flagged:
            found[u] = risk[u], len({f for d in devices[u] for f in users[d]} & flagged)
    return found


def visits(clean, gap=1800):
    events = defaultdict(list)
    for r in clean:
        if moment(r.event_time):
            events[r.user_id].append((moment(r.event_time), r.event_type))
    found = []
    for user, own in events.items():
        own.sort(key=lambda e: e[0])
        parts = []
        for at, kind in own:
            if not parts or (at - parts[-1][-1][0]).total_seconds() >= gap:
                parts.append([])
            parts[-1].append((at, kind))
        for part in parts:
            kinds = Counter(kind for _, kind in part)
            view = min((at for at, kind in part if kind == "view_product"), default=datetime.max)
            blind = sum(kind == "pay" and at < view for at, kind in part)
            found.append((user, part[0][0], part[-1][0], len(part), *(kinds[k] for k in ("view_product", "get_coupon", "submit_order", "pay")), blind))
    return found


def address_reach(log, days=7):
    users = defaultdict(set)
    for r in log:
        try:
            day = date.fromisoformat(r.dt)
        except ValueError:
            continue
        if r.user_id is not None and r.ip_address and str(day) == r.dt:
            users[day, r.ip_address].add(r.user_id)
    return {(str(day), ip): len(set().union(*(users.get((day - timedelta(k), ip), set()) for k in range(days)))) for day, ip in list(users)}


def takeovers(log, seconds=300):
    events = defaultdict(lambda: (set(), set()))
    for r in log:
        at = moment(r.event_time)
        if at and r.event_type in ("login", "pay") and None not in (r.user_id, r.ip_address):
            if (date.fromisoformat(r.dt) - at.date()).days in (0, 1):
                events[r.user_id][r.event_type == "pay"].add((at, r.event_time, r.ip_address, r.item_id))
    return {
        (user, login[1], login[2], pay[1], pay[2], pay[3])
        for user, (logins, pays) in events.items()
        for login in logins
        for pay in pays
        if login[2] != pay[2] and timedelta(0) <= pay[0] - login[0] <= timedelta(seconds=seconds) and (login[1], login[3]) != (pay[1], pay[3])
    }


def wakeups(records, quiet_days=14):
    seen = defaultdict(set)
    for user, at in records:
        if user is not None:
            seen[user].add(at)
    found = set()
    for user, times in seen.items():
        times = sorted(times)
        found |= {(user, a, b) for a, b in zip(times, times[1:]) if b - a >= timedelta(days=quiet_days)}
    return found


def block_periods(alerts, block_days=7):
    """Every blocked day of every account, cut where a day is free."""
    days, kinds = defaultdict(set), defaultdict(set)
    for user, dt, kind in alerts:
        days[user].add(date.fromisoformat(dt))
        kinds[user, date.fromisoformat(dt)].add(kind)
    found = []
    for user, own in days.items():
        blocked = sorted({day + timedelta(k) for day in own for k in range(block_days)})
        starts = [day for day in blocked if day - timedelta(1) not in blocked]
        for start in starts:
            end = next(day for day in blocked if day >= start and day + timedelta(1) not in blocked)
            inside = [day for day in own if start <= day <= end]
            names = sorted(set().union(*(kinds[user, day] for day in inside)) - {None})
            found.append((user, start, end, len(inside), ",".join(names)))
    return found


def unseen_purchases(clean):
    order = ["view_product", "get_coupon", "submit_order", "pay"]
    events = defaultdict(set)
    for r in clean:
        if moment(r.event_time) and r.event_type in order:
            events[r.user_id].add((moment(r.event_time), order.index(r.event_type)))
    found = []
    for user, own in events.items():
        done, paid = 0, []
        for at, kind in sorted(own):
            if kind == 0:
                done = 0
            elif kind == done + 1:
                done = kind % 3
                paid += [at] if kind == 3 else []
        if paid:
            found.append((user, len(paid), paid[0], paid[-1]))
    return found
