"""A brute-force model of the ledger for tests: plain Python, one command at a time.

It reads the same Parquet tables with pandas and applies the rules literally,
in command order, holding every position in a dict. It is slow and
single-threaded on purpose: it shares no code with the Spark jobs, so
agreement between the two is evidence that the set-based plans are right.
"""

from __future__ import annotations

import math
import unicodedata

import pandas as pd

MODES = ("new", "existing", "batch")


def _isnull(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT


def _strip(s):
    if _isnull(s):
        return None
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def parse_pct(text):
    if _isnull(text) or text == "":
        return None
    body = text
    sign = 1
    if body[0] in "+-":
        sign = -1 if body[0] == "-" else 1
        body = body[1:]
    if not body:
        return None
    digits = []
    for ch in body:
        if unicodedata.category(ch) != "Nd":
            return None
        digits.append(str(unicodedata.decimal(ch)))
    v = sign * int("".join(digits))
    if v < -(2**31) or v > 2**31 - 1:
        return None
    return v


def trunc_pct(q: int, p: int) -> int:
    x = q * p
    return x // 100 if x >= 0 else -((-x) // 100)


def coded_debit(c: int, total: int) -> int:
    f = float(c)
    return int(f - (total / 100.0) * f)


def load(base_dir: str):
    h = pd.read_parquet(f"{base_dir}/holdings.parquet")
    t = pd.read_parquet(f"{base_dir}/transfer_history.parquet")
    r = pd.read_parquet(f"{base_dir}/transfer_requests.parquet")
    return h, t, r


def current_holdings(h: pd.DataFrame) -> dict:
    """(security, holder) -> (quantity or None, written_at)."""
    best: dict = {}
    for sec, hol, q, w in zip(h["security"], h["holder"], h["quantity"], h["written_at"]):
        q = None if _isnull(q) else int(q)
        k = (sec, hol)
        cur = best.get(k)
        if cur is None:
            best[k] = (q, w)
            continue
        cq, cw = cur
        if w > cw or (w == cw and (cq is None or (q is not None and q > cq))):
            best[k] = (q, w)
    return best


def _key_text(x):
    # Sort key with null last, comparing by code point.
    return (1, "") if _isnull(x) else (0, x)


def dedupe(rows: list[dict], first=False) -> list[dict]:
    groups: dict = {}
    for row in rows:
        groups.setdefault((row["command_id"], row["seq"]), []).append(row)
    out = []
    for rows in groups.values():
        rows.sort(key=lambda x: (
            x["received_at"].value * (1 if first else -1), _key_text(x["pct_text"]), _key_text(x["sender"]),
            _key_text(x["receiver"]), _key_text(x["mode"]), x["submitted_at"].value,
        ))
        best = dict(rows[0])
        best["copies"] = len(rows)
        out.append(best)
    return out


def ingest(deduped: list[dict]) -> list[dict]:
    legs = []
    for row in deduped:
        mode = row["mode"] if row["mode"] in MODES else None
        s, rc = row["sender"], row["receiver"]
        s = None if _isnull(s) else s
        rc = None if _isnull(rc) else rc
        if mode == "batch":
            s, rc = _strip(s), _strip(rc)
        pct = parse_pct(row["pct_text"])
        legs.append(dict(
            command_id=int(row["command_id"]), seq=int(row["seq"]), mode=mode, sender=s, receiver=rc, pct=pct,
            malformed=mode is None or s is None or rc is None or pct is None,
        ))
    return legs


class Ledger:
    """Positions and role facts, mutated command by command."""

    def __init__(self, positions: dict, history: pd.DataFrame):
        self.pos = dict(positions)  # (security, holder) -> quantity or None
        self.by_holder: dict = {}
        for sec, hol in self.pos:
            self.by_holder.setdefault(hol, []).append(sec)
        self.senders = set(x for x in history["sender"] if not _isnull(x))
        self.receivers = set(x for x in history["receiver"] if not _isnull(x))
        self.touched: set = set()
        self.before: dict = {}  # quantities before the present command, of the positions it wrote

    def holds(self, name) -> bool:
        return name in self.by_holder

    def secs(self, name) -> list:
        return list(self.by_holder.get(name, []))

    def get(self, sec, hol) -> int:
        q = self.pos.get((sec, hol))
        return 0 if q is None else q

    def set(self, sec, hol, q) -> None:
        self.before.setdefault((sec, hol), self.pos.get((sec, hol)))
        if (sec, hol) not in self.pos:
            self.by_holder.setdefault(hol, []).append(sec)
        self.pos[(sec, hol)] = q
        self.touched.add((sec, hol))

    def reason(self, leg, strict=False):
        mode, s, r, p = leg["mode"], leg["sender"], leg["receiver"], leg["pct"]
        malformed = leg["malformed"]
        if strict and not malformed and (_strip(s) == "" or _strip(r) == ""):
            malformed = True
        if malformed:
            return "MALFORMED"
        if p > 100 and (strict or mode != "batch"):
            return "PCT_OVER_MAX"
        if strict and p < 0:
            return "PCT_NEGATIVE"
        if s == r:
            return "SELF_TRANSFER"
        if s in self.receivers:
            return "SENDER_WAS_RECEIVER"
        if r in self.senders:
            return "RECEIVER_WAS_SENDER"
        if not self.holds(s):
            return "SENDER_UNKNOWN"
        if mode == "new" and self.holds(r):
            return "RECEIVER_NOT_NEW"
        if mode == "existing" and not self.holds(r):
            return "RECEIVER_UNKNOWN"
        return None


def settle(base_dir: str, modes=MODES, strict=False, skip_commands=frozenset(), movements=None, effects=None, first=False):
    """Apply the log in command order; returns (positions dict, verdicts dict).

    When ``movements`` is a dict it receives {(command_id, seq, security):
    (sender, receiver, base, credit)} for every share movement, and
    ``effects`` {(command_id, security, holder): (before, after)} for every
    position that a command wrote. With ``first``, the version of each leg
    received first counts.
    """
    h, t, r = load(base_dir)
    opening = {k: v[0] for k, v in current_holdings(h).items()}
    legs = [x for x in ingest(dedupe(r.to_dict("records"), first)) if x["command_id"] not in skip_commands]
    if set(modes) != set(MODES):
        legs = [x for x in legs if x["mode"] in modes]
    ledger = Ledger(opening, t)
    verdicts = apply(ledger, legs, strict, movements, effects)
    return ledger.pos, verdicts


def apply(ledger: Ledger, legs: list[dict], strict=False, movements=None, effects=None) -> dict:
    """Apply typed legs to a ledger in command order; returns their verdicts."""
    moves = {} if movements is None else movements
    if strict:
        for leg in legs:
            leg.update(sender=_strip(leg["sender"]), receiver=_strip(leg["receiver"]))
    commands: dict = {}
    for leg in legs:
        commands.setdefault(leg["command_id"], []).append(leg)
    verdicts = {}
    for cid in sorted(commands):
        cmd = sorted(commands[cid], key=lambda x: x["seq"])
        ledger.before = {}
        reasons = {x["seq"]: ledger.reason(x, strict) for x in cmd}
        accepted = []
        singles = [x for x in cmd if reasons[x["seq"]] is None and x["mode"] in ("new", "existing")]
        batch = [x for x in cmd if reasons[x["seq"]] is None and x["mode"] == "batch"]
        for leg in singles:
            s, rc, p = leg["sender"], leg["receiver"], leg["pct"]
            for sec in ledger.secs(s):
                q = ledger.get(sec, s)
                a = trunc_pct(q, p)
                moves[(cid, leg["seq"], sec)] = (s, rc, q, a)
                ledger.set(sec, s, q - a)
                ledger.set(sec, rc, ledger.get(sec, rc) + a)
            accepted.append(leg)
        if batch:
            totals: dict = {}
            for leg in batch:
                totals[leg["sender"]] = totals.get(leg["sender"], 0) + leg["pct"]
            refusal = None
            if strict:
                snd = {x["sender"] for x in batch}
                rcv = {x["receiver"] for x in batch}
                if snd & rcv:
                    refusal = "ROLE_CONFLICT_IN_BATCH"
                elif any(v >= 100 for v in totals.values()):
                    refusal = "BATCH_OVER_BUDGET"
            elif not any(v < 100 for v in totals.values()):
                refusal = "BATCH_OVER_BUDGET"
            if refusal:
                for leg in batch:
                    reasons[leg["seq"]] = refusal
            elif strict:
                start = {(sec, leg["sender"]): ledger.get(sec, leg["sender"])
                         for leg in batch for sec in ledger.secs(leg["sender"])}
                for leg in batch:
                    s, rc, p = leg["sender"], leg["receiver"], leg["pct"]
                    for sec in ledger.secs(s):
                        a = trunc_pct(start[(sec, s)], p)
                        moves[(cid, leg["seq"], sec)] = (s, rc, start[(sec, s)], a)
                        ledger.set(sec, rc, ledger.get(sec, rc) + a)
                        ledger.set(sec, s, ledger.get(sec, s) - a)
                    accepted.append(leg)
            else:
                for leg in batch:
                    s, rc, p = leg["sender"], leg["receiver"], leg["pct"]
                    for sec in ledger.secs(s):
                        a = trunc_pct(ledger.get(sec, s), p)
                        moves[(cid, leg["seq"], sec)] = (s, rc, ledger.get(sec, s), a)
                        ledger.set(sec, rc, ledger.get(sec, rc) + a)
                    accepted.append(leg)
                for s, total in totals.items():
                    for sec in ledger.secs(s):
                        ledger.set(sec, s, coded_debit(ledger.get(sec, s), total))
        for leg in accepted:
            ledger.senders.add(leg["sender"])
            ledger.receivers.add(leg["receiver"])
        for leg in cmd:
            verdicts[(cid, leg["seq"])] = reasons[leg["seq"]]
        if effects is not None:
            effects.update({(cid, *k): (q or 0, ledger.pos[k]) for k, q in ledger.before.items()})
    return verdicts


def opening_verdicts(base_dir: str, strict=False):
    """Every leg judged alone against the opening snapshot: {(command_id, seq): reason}."""
    h, t, r = load(base_dir)
    opening = {k: v[0] for k, v in current_holdings(h).items()}
    ledger = Ledger(opening, t)
    return {(x["command_id"], x["seq"]): ledger.reason(x, strict) for x in ingest(dedupe(r.to_dict("records")))}


def batch_alone(base_dir: str, gate: bool):
    """Settle every batch command alone against the opening snapshot, as coded.

    Returns (credits, losses): credits {(command_id, seq, security): (sender,
    receiver, base, credit)} and losses {(command_id, security): lost} for
    commands whose totals change. With ``gate`` False the budget gate is not
    applied (every command with valid legs runs).
    """
    h, t, r = load(base_dir)
    opening = {k: v[0] for k, v in current_holdings(h).items()}
    snapshot = Ledger(opening, t)
    legs = [x for x in ingest(dedupe(r.to_dict("records"))) if x["mode"] == "batch" and snapshot.reason(x) is None]
    commands: dict = {}
    for leg in legs:
        commands.setdefault(leg["command_id"], []).append(leg)
    credits, losses = {}, {}
    for cid, cmd in commands.items():
        cmd.sort(key=lambda x: x["seq"])
        totals: dict = {}
        for leg in cmd:
            totals[leg["sender"]] = totals.get(leg["sender"], 0) + leg["pct"]
        if gate and not any(v < 100 for v in totals.values()):
            continue
        ledger = Ledger(opening, t)
        for leg in cmd:
            s, rc, p = leg["sender"], leg["receiver"], leg["pct"]
            for sec in ledger.secs(s):
                b = ledger.get(sec, s)
                a = trunc_pct(b, p)
                credits[(cid, leg["seq"], sec)] = (s, rc, b, a)
                ledger.set(sec, rc, ledger.get(sec, rc) + a)
        for s, total in totals.items():
            for sec in ledger.secs(s):
                ledger.set(sec, s, coded_debit(ledger.get(sec, s), total))
        change: dict = {}
        for key in ledger.touched:
            q = ledger.pos[key]
            old = opening.get(key)
            if q != old:
                delta = (0 if q is None else q) - (0 if old is None else old)
                change[key[0]] = change.get(key[0], 0) + delta
        for sec, delta in change.items():
            if delta != 0:
                losses[(cid, sec)] = -delta
    return credits, losses
