"""Parse incoming text files into typed rows, quarantining malformed lines."""

from tallyhouse.plans.ingest.quote_files import quote_files_parse
from tallyhouse.plans.ingest.trade_files import staged_trade_files_load

__all__ = ["quote_files_parse", "staged_trade_files_load"]
