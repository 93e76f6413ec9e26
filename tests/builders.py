"""Builders for synthetic test rows, and a helper that writes them to input tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from listinglens.sources.schemas import RECORD_COLUMNS, SCHEMAS, SHOP_ATTRIBUTES

UTC_OFFSET = timedelta(hours=9)


def at(text: str) -> datetime:
    """Parse ``dd HH:mm:ss[.SSS]`` as a timestamp in January 2024."""
    return datetime.fromisoformat(f"2024-01-{text}")


def jan(day: int) -> date:
    return date(2024, 1, day)


def compact(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def element(
    shop_no: object, kind: str | None = None, score: object = 50.5, **members
) -> str:
    """Build a JSON result element in the format that the service writes."""
    close_dates = {
        key: members.pop(key)
        for key in ("temporaryCloseDate", "closeDate")
        if key in members
    }
    return compact(
        {
            "shopNumber": shop_no,
            "shopAd": {"adKind": kind} if kind else None,
            "shopAdsInService": [kind] if kind else [],
            "shopScore": score,
            **close_dates,
            "useQuickPay": True,
            "blocked": False,
            "shopOpened": True,
            **members,
        }
    )


def make_request_body(
    neighborhood: object = 1101, category: object = 1, offset: object = 0, **members
) -> str:
    return compact(
        {
            "subRegionId4User": neighborhood,
            "categoryId": category,
            **members,
            "appVersion": "8.4",
            "page": {"from": offset, "size": 25},
        }
    )


def request(
    local_time: str | datetime, results: Iterable | None = (), **columns
) -> dict:
    """Build a production listing log row whose partition columns match its timestamp.

    Integers in ``results`` are treated as shop numbers and converted to result elements.
    """
    local_ts = at(local_time) if isinstance(local_time, str) else local_time
    if results is not None:
        results = [element(item) if isinstance(item, int) else item for item in results]
    return {
        "log_dt": local_ts.date(),
        "log_hour": local_ts.hour,
        "log_date": local_ts - UTC_OFFSET,
        "env": "RELEASE",
        "servicetype": "MARKET",
        "logtype": "MarketListingLog",
        "request": make_request_body(),
        "resultshops": results,
        **columns,
    }


def shop(shop_no: object, **columns) -> dict:
    """Build an active shop in the default neighborhood and category of :func:`make_request_body`."""
    defaults = (f"Shop {shop_no}", "900", "10", "110", "1101", "1", "Y", "N")
    return {"shop_no": str(shop_no), **dict(zip(SHOP_ATTRIBUTES, defaults)), **columns}


def update(
    update_id: int, local_time: str, shop_no: int, kind: str = "U", **columns
) -> dict:
    state = {"shop_no": str(shop_no)} if kind == "D" else shop(shop_no, **columns)
    changed_at = at(local_time) - UTC_OFFSET
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "change_kind": kind,
        **state,
    }


def make_ticket(
    ticket_id: int, start: str = "10 00:00:00", end: str = "10 23:59:59", **columns
) -> dict:
    return {
        "ticket_id": ticket_id,
        "opened_at": at("12 12:00:00") - UTC_OFFSET,
        "start_text": f"2024-01-{start}",
        "end_text": f"2024-01-{end}",
        **columns,
    }


def payload(row: dict, **members) -> str:
    """Serialize a log row as the collector's JSON payload."""
    record = {name: row[name] for name in RECORD_COLUMNS}
    record["log_date"] = row["log_date"] and row["log_date"].isoformat(
        " ", "milliseconds"
    )
    return compact(record | members)


def line(line_id: int, content: dict | str | None) -> dict:
    payload_text = payload(content) if isinstance(content, dict) else content
    return {
        "line_id": line_id,
        "received_at": at("29 01:00:00"),
        "payload": payload_text,
    }


def code(main_cd: str, det_cd: str, name: str | None, **columns) -> dict:
    return {
        "main_cd": main_cd,
        "det_cd": det_cd,
        "cd_nm": name,
        "use_yn": "Y",
        **columns,
    }


CODES = [
    code("B0006", "10", "Avrelia", ref_9="Y"),
    code("B0007", "110", "Harbor", ref_1="10"),
    code("B0007", "120", "Hills", ref_1="10"),
    code("B0008", "1101", "Dockside", ref_1="10", ref_2="110"),
    code("B0008", "1102", "Old Town", ref_1="10", ref_2="110"),
    code("B0008", "1201", "Summit", ref_1="10", ref_2="120"),
    code("B0013", "1", "Noodles"),
    code("B0013", "2", "Pizza"),
]


class DataFolder:
    """A directory of input tables. Each call to :meth:`add` appends one Parquet file."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        for table in SCHEMAS:
            self.folder(table).mkdir(parents=True)
        self.add("codes", CODES)

    def folder(self, table: str) -> Path:
        return Path(self.path) / f"{table}.parquet"

    def add(self, table: str, rows: Iterable[dict]) -> None:
        arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
        part_number = len(list(self.folder(table).iterdir()))
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_path = self.folder(table) / "_unfinished"
        pq.write_table(arrow_table, temp_path)
        temp_path.rename(self.folder(table) / f"part-{part_number:04d}.parquet")


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, in the order Spark returns the rows."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))
