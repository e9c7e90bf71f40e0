"""closewise: a Spark-native monthly management-accounting close.

From general-ledger postings, monthly loan snapshots and a sales-manager
scorecard, closewise conforms the raw feeds, measures the loan book, allocates
head-office income and cost to regions by driver shares, rolls the result up
into a regional profit-and-loss statement with ratios, and ranks sales
managers company-wide.  Every step is a DataFrame transformation; the two
large facts are each reduced once to small month x area aggregates and all
later steps work on those.
"""

from closewise.config import DEFAULT_MONTH, CloseRules

__all__ = ["DEFAULT_MONTH", "CloseRules"]
