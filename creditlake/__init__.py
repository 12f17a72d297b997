"""creditlake: lending-book analytics on Spark.

Lands loan-application, repayment and cash-flow events, rolls them up into a
borrower mart, reports portfolio economics, derives and validates feature
groups, and prepares, trains, evaluates and explains delinquency models --
all as DataFrame jobs that run unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
