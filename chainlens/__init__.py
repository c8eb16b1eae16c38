"""chainlens: a Spark-native KPI warehouse for Bitcoin and Ethereum market and chain data.

The package turns landed API responses and a raw topic stream into typed
time-series tables, keeps them compact, rebuilds account balances from chain
exports to measure wealth concentration, scores message sentiment and serves
dashboard and monitoring views.  Every operator is a DataFrame-in,
DataFrame-out function built from Spark SQL expressions.
"""

DEFAULT_AS_OF = "2024-05-01 00:00:00"
