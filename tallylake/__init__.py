"""Load paginated JSON extracts from a bookkeeping service into history, landing and file tables."""

__version__ = "0.1.0"
