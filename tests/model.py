"""One refresh cycle in plain Python over small tables, to compare the jobs with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

HIDDEN = [r"^[A-Z,/]{3,}(\s[A-Z]{2,}){0,2}:", r"[A-Z0-9,^]{3}/", r"END OF K?DOR RESPONSE", r"---", r"10-[0-9]{2}",
          r"LICENSE:", r"\*\*\*", r"Field Event"]
CALL = ("eid", "ag_id", "tycod", "sub_tycod", "ad_ts", "udts", "xdts", "num_1")
ADDRESS = ("estnum", "edirpre", "efeanme", "efeatyp", "xstreet1", "xstreet2")
BOARD = (*CALL, *ADDRESS, "esz", "comments", "unit_count")


class Cycle:
    def __init__(self, folder: str, as_of: str):
        self.folder, self.at = folder, datetime.fromisoformat(as_of)

    def table(self, name: str) -> list[dict]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [{k: None if v == "" else v for k, v in row.items()} for row in rows]

    def before(self, minutes: int) -> str:
        return f"{self.at - timedelta(minutes=minutes):%Y%m%d%H%M%S}"

    def open_since(self, minutes: int) -> list[dict]:
        return [c for c in self.table("calls") if c["open_and_curent"] == "T" and (c["ad_ts"] or "") > self.before(minutes)]

    def recent_calls(self) -> set[tuple]:
        places = defaultdict(set)
        for place in self.table("locations"):
            if place["curent"] == "T":
                places[place["eid"]].add(tuple(place[k] for k in ADDRESS))
        return {(*(c[k] for k in CALL), *place, c["esz"]) for c in self.open_since(8) if c["eid"] is not None for place in places[c["eid"]]}

    def call_narratives(self) -> dict[tuple, str]:
        lines, told = defaultdict(list), defaultdict(list)
        for line in self.table("comments"):
            if line["comm_key"] == 0 and line["comm"] and not any(re.search(p, line["comm"], re.ASCII) for p in HIDDEN):
                order = [(line[k] is None, line[k] or 0) if line[k] is not None else (True, 0) for k in ("cdts", "lin_grp", "lin_ord")]
                lines[line["eid"]].append((*order, line["comm"]))
        for c in self.open_since(8):
            if c["eid"] is not None:
                told[c["eid"], c["num_1"], c["ad_ts"]] += lines[c["eid"]]
        return {key: " ".join(line[-1] for line in sorted(found))[:4000] for key, found in told.items() if found}

    def arrived_units(self) -> dict[tuple, int]:
        units = defaultdict(set)
        for u in self.table("unit_history"):
            if u["unit_status"] == "AR":
                units[u["eid"], u["num_1"], u["ag_id"]].add(u["unid"])
        calls = {(c["eid"], c["num_1"], c["ag_id"], c["ad_ts"]) for c in self.open_since(20)}
        return {c: len(units[c[:3]] - {None}) for c in calls if None not in c[:3] and c[:3] in units}

    def refresh_board(self) -> Counter:
        fresh = defaultdict(list)
        for row in self.recent_calls():
            fresh[row[0], row[7], row[4]].append(dict(zip(BOARD, row)))
        board, known = self.table("board"), set()
        for row in board:
            key = row["eid"], row["num_1"], row["ad_ts"]
            known.add(key)
            if None not in key and len(fresh[key]) == 1:
                row.update(fresh[key][0])
        for key, rows in fresh.items():
            if None in key or len(rows) == 1 and key not in known:
                board += [dict.fromkeys(BOARD) | row for row in rows]
        texts, counts = self.call_narratives(), self.arrived_units()
        for row in board:
            key = row["eid"], row["num_1"], row["ad_ts"]
            if None not in key:
                row["comments"] = texts.get(key, row["comments"])
                row["unit_count"] = counts.get((*key[:2], row["ag_id"], key[2]), row["unit_count"])
        return Counter(tuple(row.values()) for row in ({k: r[k] for k in ("eid", *BOARD[1:])} for r in board)
                       if row["xdts"] is None and (row["ad_ts"] is None or row["ad_ts"][:14] >= self.before(120)))


def as_rows(found) -> Counter:
    """Any result of the model as a multiset of rows."""
    if isinstance(found, dict) and not isinstance(found, Counter):
        found = [(*key, value) for key, value in found.items()]
    return Counter(found)
