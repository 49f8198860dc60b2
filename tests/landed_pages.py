"""A transport for the paged reader that needs no network: it replays pages from a Parquet table."""

from __future__ import annotations


class LandedPagesTransport:
    """Replays landed responses: the first landing of (query, offset), optionally of one request."""

    def __init__(self, options: dict):
        self.path = options["landed_path"]
        self.request_id = options.get("request_id")

    def fetch(self, query: str, offset: int, limit: int) -> tuple[int | None, str | None]:
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        filters = [("query_text", "=", query), ("page_offset", "=", offset)]
        if self.request_id:
            filters.append(("request_id", "=", self.request_id))
        t = pq.read_table(self.path, columns=["page_id", "http_status", "body"], filters=filters)
        if t.num_rows == 0:
            return 404, ""
        first = pc.index(t.column("page_id"), pc.min(t.column("page_id")))
        row = t.slice(first.as_py(), 1).to_pylist()[0]
        return row["http_status"], row["body"]
