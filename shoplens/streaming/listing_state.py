"""Per-listing state for the review-page stream, kept in Spark's checkpointed state store.

The state of a listing (one product's reviews of one type) is its starting cursor and, in a map with
an entry per page, the counting fetch of every review page seen so far: path, head date, no-reviews
marker and the fetch order.  Each micro-batch writes only the entries of pages whose counting fetch
changed, then folds the listing again from the starting cursor, so pages arriving late or out of order
give the same kept pages and cursor as one batch fold.  A batch that changes no page gives no rows.
State grows with crawl days and crawl depth of one listing, never with review counts.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor

from shoplens.functions.dates import NEVER_SEEN
from shoplens.operators.cursor import fold_listing

# Ship the state function with the task instead of requiring the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The state store that keeps one entry per map key.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUTPUT_SCHEMA = ("goods_id long, review_type string, kind string, crawl_date date, page_num int, path string, "
                 "head_date date, cursor date")
_COLUMNS = ["goods_id", "review_type", "kind", "crawl_date", "page_num", "path", "head_date", "cursor"]


def _value(v):
    return None if v is None or pd.isna(v) else v


class ListingPages(StatefulProcessor):
    """Merges new pages into a listing's state and emits its kept pages and cursor."""

    def init(self, handle) -> None:
        self.start = handle.getValueState("start", "cursor date")
        self.pages = handle.getMapState("pages", "crawl_date date, page_num int",
                                        "fetched_at string, html_len long, html_md5 string, path string, head_date date, empty boolean")

    def handleInputRows(self, key, rows, timerValues):
        changed = False
        for pdf in rows:
            for r in pdf.itertuples(index=False):
                if not self.start.exists():
                    self.start.update((_value(r.start_cursor) or NEVER_SEEN,))
                page = (r.crawl_date, int(r.page_num))
                fetch = (str(r.fetched_at), int(r.html_len), str(r.html_md5))
                if not self.pages.containsKey(page) or tuple(self.pages.getValue(page))[:3] < fetch:
                    self.pages.updateValue(page, (*fetch, r.path, _value(r.head_date), bool(r.empty)))
                    changed = True
        if changed:
            pages = [(*page, *tuple(fetch)[3:]) for page, fetch in self.pages.iterator()]
            kept, cursor = fold_listing(pages, self.start.get()[0])
            out = [(*key, "page", day, n, path, head, None) for day, n, path, head in kept]
            yield pd.DataFrame([*out, (*key, "cursor", None, None, None, None, cursor)], columns=_COLUMNS)

    def close(self) -> None:
        pass
