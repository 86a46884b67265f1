"""Column names and fixed vocabularies shared by the operators."""

from __future__ import annotations

# Columns that identify a repeated invoice line: two lines equal in all of
# these (nulls equal, text compared exactly) are copies of one another.
BUSINESS_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Columns of a clean (typed) invoice line.
LINE_COLUMNS = (
    "line_id",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

# Columns of a net line: a clean line after cancellations are netted out.
NET_LINE_COLUMNS = LINE_COLUMNS + ("quantity_canceled", "total_price")

# Matching status of a cancellation line.
MATCHED_SINGLE = "matched_single"
MATCHED_MULTI = "matched_multi"
DOUBTFUL = "doubtful"
UNRESOLVED = "unresolved"
MATCH_STATUSES = (MATCHED_SINGLE, MATCHED_MULTI, DOUBTFUL, UNRESOLVED)

# Description of discount lines; these are never treated as cancellations.
DISCOUNT_DESCRIPTION = "Discount"
# Stock code of discount lines.
DISCOUNT_CODE = "D"

# Sterling edges of the basket value histogram (ranges open at both ends).
BASKET_EDGES = (0, 50, 100, 200, 500, 1000, 5000, 50000)

# Upper bounds of the right-closed product price bands; the last band is
# everything above the last bound.
PRICE_BAND_BOUNDS = (1, 2, 3, 5, 10)
PRICE_BAND_LABELS = ("0<.<1", "1<.<2", "2<.<3", "3<.<5", "5<.<10", ".>10")

# Colour words and tags dropped from the product vocabulary.
VOCABULARY_STOP_WORDS = ("pink", "blue", "tag", "green", "orange")
# Keywords left out of the per-category keyword counts (word-cloud data).
CATEGORY_KEYWORD_STOP_WORDS = ("art", "set", "heart", "pink", "blue", "tag")

# Training/holdout cutoff of the basket time split.
TIME_SPLIT_CUTOFF = "2011-10-01 00:00:00"

# Customer features used for clustering, and for classification.
N_CATEGORIES = 5
CATEGORY_COLUMNS = tuple(f"categ_{i}" for i in range(N_CATEGORIES))
CLUSTER_FEATURES = ("n_baskets", "min_basket", "max_basket", "mean_basket") + CATEGORY_COLUMNS
CLASSIFIER_FEATURES = ("mean_basket",) + CATEGORY_COLUMNS
