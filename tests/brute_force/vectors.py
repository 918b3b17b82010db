"""Pure-Python reference implementation of the embedding queries, modeling the table as a dict."""

from datetime import UTC, datetime

from tests.brute_force.values import group_rows

RUN_TIME = datetime(2025, 4, 14, tzinfo=UTC)


def _get_embedding_text(rows):
    row = max(
        rows,
        key=lambda row: [
            (row[name] is not None, row[name]) for name in ("title", "subtitle")
        ],
    )
    return f"{row['title'] or ''} {row['subtitle'] or ''}".strip()


class VectorsReference:
    """Each public method returns the expected rows for the query of the same name, without newly computed embeddings."""

    def __init__(self, tables):
        self.stored = {row["id"]: row for row in tables["product_embeddings"]}
        self.pending = group_rows(
            [row for row in tables["fact_products"] if row["id"] not in self.stored],
            "id",
        )
        self.staged = {
            row["stage_id"]: row
            for row in tables["staged_vectors"]
            if row["id"] is not None
        }

    def embedding_backfill(self):
        for row in self.stored.values():
            yield {**row, "action": "kept", "embed_text": None}
        for (product_id,), rows in self.pending.items():
            yield {
                "id": product_id,
                "action": "inserted",
                "embed_text": _get_embedding_text(rows),
                "last_updated": RUN_TIME,
            }

    def embedding_backfill_day(self):
        for (product_id,), rows in self.pending.items():
            if day_rows := [row for row in rows if row["dwid"] == "20250413"]:
                yield {
                    "id": product_id,
                    "embed_text": _get_embedding_text(day_rows),
                    "last_updated": RUN_TIME,
                }

    def stream_embed_new_products(self):
        for (product_id,), rows in self.pending.items():
            (dwid,), day_rows = min(group_rows(rows, "dwid").items())
            yield {
                "id": product_id,
                "first_dwid": dwid,
                "embed_text": _get_embedding_text(day_rows),
            }

    def stream_embedding_merge(self):
        table = {
            product_id: {**row, "writes": 0} for product_id, row in self.stored.items()
        }
        for _, row in sorted(self.staged.items()):
            vector = row["embedding"] and [
                round(element, 6) for element in row["embedding"]
            ]
            existing = table.get(row["id"])
            if existing is None or (
                None not in (vector, existing["embedding"])
                and vector != existing["embedding"]
            ):
                write_count = existing["writes"] + 1 if existing else 1
                table[row["id"]] = {
                    **row,
                    "embedding": vector,
                    "last_updated": row["staged_at"],
                    "writes": write_count,
                }
        return list(table.values())
