"""The statement and the ranking worked out row by row in plain Python, to compare the Spark jobs with.

It takes the raw feeds as lists of dicts and follows the definitions of the
measures one at a time.  ``None`` stands for SQL's NULL.
"""

from __future__ import annotations

from collections import defaultdict

POOL_SHARE = {6: "exposure", 10: "group1", 11: "group2", 12: "cards", 13: "group1", 14: "exposure", 17: "all",
              18: "all", 19: "all", 20: "staff", 21: "staff", 22: "staff"}


def _add(values):
    """SQL's SUM: NULLs are ignored; None over nothing."""
    values = [float(v) for v in values if v is not None]
    return sum(values) if values else None


def _ratio(a, b):
    return None if a is None or b is None or b == 0 else a / b


def ledger_to_date(feeds: dict, month: int) -> dict:
    """(line, area) -> amount up to ``month``."""
    areas = {a["area_code"]: a["area_id"] for a in feeds["areas"]}
    rules = sorted(feeds["account_rules"], key=lambda r: (r["rule_order"], r["funding_id"]))
    lines: dict = {}

    def line_of(account):
        if account not in lines:
            lines[account] = next((r["funding_id"] for r in rules if account is not None and (
                r["account_code"] == account if r["account_code"] is not None
                else r["account_prefix"] is not None and str(account).startswith(r["account_prefix"]))), -1)
        return lines[account]

    amounts = defaultdict(list)
    for p in feeds["gl_postings"]:
        day, code, line = p["transaction_date"], p["analysis_code"], line_of(p["account_code"])
        if day is not None and day.year * 100 + day.month + 200 <= month and line > 0:
            letter = code[8] if code is not None and len(code) > 8 else None
            amounts[line, areas.get("A" if letter == "0" else letter)].append(p["amount"])
    return {key: _add(values) for key, values in amounts.items()}


def drivers(feeds: dict, month: int) -> dict:
    """area -> measures; area 0 is the company."""
    regions = {p["city_name"]: p["area_key"] for p in feeds["provinces"]}
    loans = [(r["kpi_month"] + 200, regions.get(r["pos_city"]), r["max_bucket"] or 1, r) for r in feeds["loans"]
             if r["kpi_month"] + 200 <= month]
    cells = defaultdict(list)
    for m, area, bucket, r in loans:
        cells[m, area].append((bucket, r["outstanding_principal"], r["write_off_month"] == r["kpi_month"],
                               r["write_off_balance_principal"]))
    written_off = {key: _add(w for _, _, now, w in rows if now) for key, rows in cells.items()
                   if any(now for _, _, now, _ in rows)}
    portfolio = {}
    for (m, area), rows in cells.items():
        buckets = {b for b, _, _, _ in rows}
        if area is not None and {1, 2} <= buckets and (m, area) in written_off:
            earlier = [k for k in written_off if k[1] == area and k[0] < m]
            prior = written_off[max(earlier)] if earlier else 0
            late = _add(p for b, p, _, _ in rows if b >= 2)
            portfolio[m, area] = {
                "group1": _add(p for b, p, _, _ in rows if b == 1), "group2": _add(p for b, p, _, _ in rows if b == 2),
                "late": late, "all": _add(p for _, p, _, _ in rows),
                "exposure": None if None in (late, written_off[m, area], prior) else late + written_off[m, area] + prior}

    def measures(area):
        own = [(m, a, b, r) for m, a, b, r in loans if area == 0 or a == area]
        kept = {k: v for k, v in portfolio.items() if area in (0, k[1])}
        out = {}
        for name in ("group1", "group2", "late", "all"):
            monthly = [_add(v[name] for k, v in kept.items() if k[0] == m) for m in {k[0] for k in kept}]
            monthly = [x for x in monthly if x is not None]
            out[name] = sum(monthly) / len(monthly) if monthly else None
        out["exposure"] = _add(v["exposure"] for v in kept.values())
        out["cards"] = sum(r["psdn"] is not None for _, _, _, r in own)
        out["staff"] = sum(area in (0, s["area_key"]) for s in feeds["staff_roster"])
        bad = [r["outstanding_principal"] for m, _, b, r in own if m == month and b >= 3]
        last = [r["outstanding_principal"] for m, _, _, r in own if m == month]
        lost = [r["write_off_balance_principal"] for _, _, _, r in own if r["write_off_month"] == r["kpi_month"]]
        out |= {"npl": _add(bad), "closing": _add(last), "lost": _add(lost)}
        complete = kept and own and out["staff"] and bad and last and lost
        return out if area == 0 or complete else None

    found = {a["area_id"]: measures(a["area_id"]) for a in feeds["areas"]}
    return {area: m for area, m in found.items() if m is not None}


def statement(feeds: dict, month: int) -> list:
    """(area, line, before, after) rows."""
    amounts, by_area = ledger_to_date(feeds, month), drivers(feeds, month)
    share = {area: {k: 0.0 if area == 0 else _ratio(v, by_area[0][k]) for k, v in m.items()} for area, m in by_area.items()}
    leaves = []
    for (line, area), own in amounts.items():
        if line in POOL_SHARE and area in share and (line, 0) in amounts:
            part, pool = share[area][POOL_SHARE[line]], amounts[line, 0]
            leaves.append((area, line, own, None if None in (own, part, pool) else own + part * pool))
        if line in (15, 16):
            for to in share:
                part = None if None in (own, share[to]["all"]) else own * share[to]["all"]
                leaves.append((to, line, own, own if part == 0 else part))
    out = list(leaves)
    for area in {a for a, *_ in leaves}:
        total: dict = {}

        def put(line, parts, area=area, total=total):
            rows = [total[p] for p in parts if p in total]
            if rows:
                total[line] = tuple(_add(r[k] for r in rows) for k in (0, 1))
                out.append((area, line, *total[line]))

        for line in {line for a, line, *_ in leaves if a == area}:
            total[line] = tuple(_add(r[k] for r in leaves if r[:2] == (area, line)) for k in (2, 3))
        for line, parts in ((7, range(10, 15)), (8, (15, 16)), (9, (17, 18, 19)), (5, (20, 21, 22)), (4, (7, 8, 9)),
                            (1, (4, 5, 6))):
            put(line, parts)

        def ratio(line, over, under, sign=1, area=area, total=total):
            if all(p in total for p in (over, *under)):
                values = []
                for k in (0, 1):
                    below = [total[p][k] for p in under]
                    r = _ratio(total[over][k], None if None in below else sum(below))
                    values.append(None if r is None else sign * r * 100)
                out.append((area, line, *values))

        total[2] = (by_area[area]["staff"],) * 2
        ratio(23, 5, (4,), -1)
        ratio(24, 1, (7, 17))
        ratio(25, 1, (8,), -1)
        ratio(26, 1, (2,))
    for area, m in by_area.items():
        out.append((area, 2, m["staff"], m["staff"]))
        bad = None if None in (m["lost"], m["npl"]) else m["lost"] + m["npl"]
        whole = None if None in (m["lost"], m["closing"]) else m["lost"] + m["closing"]
        r = _ratio(bad, whole)
        out.append((area, 27, 0.0, None if r is None else 100 * r))
    return out + [(a["area_id"], 3, 0.0, 0.0) for a in feeds["areas"]]


def ranking(feeds: dict, month: int) -> dict:
    """email -> (four scale ranks, four financial ranks, their sums, ranks of the sums, final score and rank)."""
    after = {(a, line): value for a, line, _, value in statement(feeds, month)}
    names = {a["area_name"]: a["area_id"] for a in feeds["areas"] if a["area_id"]}
    prefixes = ("jan", "feb", "mar", "apr", "may")[:month % 100]
    emails = [r["email"] for r in feeds["scorecard_feed"]]
    rows = {}
    for r in feeds["scorecard_feed"]:
        area = names.get(r["area_name"])
        if r["email"] is not None and area is not None and emails.count(r["email"]) == 1:
            monthly = [[r[f"{p}_{m}"] for p in prefixes] for m in ("ltn", "psdn", "appro_rate")]
            means = [None if None in v else float(sum(v)) / len(v) for v in monthly]
            rows[r["email"]] = means + [after.get((area, line)) for line in (27, 23, 24, 25, 26)]

    def ranks(values: dict, highest_first: bool, dense: bool) -> dict:
        def key(v):
            return (0 if highest_first else 2, 0) if v is None else (1, -v if highest_first else v)
        keys = [key(v) for v in values.values()]
        return {e: 1 + len({k for k in keys if k < key(v)} if dense else [k for k in keys if k < key(v)])
                for e, v in values.items()}

    columns = [ranks({e: v[k] for e, v in rows.items()}, k not in (3, 4), k > 3) for k in range(8)]
    scale = {e: sum(c[e] for c in columns[:4]) for e in rows}
    fin = {e: sum(c[e] for c in columns[4:]) for e in rows}
    final = {e: scale[e] + fin[e] for e in rows}
    places = [ranks(s, False, False) for s in (scale, fin, final)]
    return {e: (*[c[e] for c in columns], scale[e], places[0][e], fin[e], places[1][e], final[e], places[2][e])
            for e in rows}
