"""ledgerflow: validation and settlement of share transfers on Spark.

A holder owns a quantity of each security. A transfer request moves a
percentage of every position its sender holds to a receiver, either a holder
who holds nothing yet, one who already holds something, or many receivers in
one batch. The package checks each request against ownership and role rules
and settles accepted ones, as set-based DataFrame jobs over whole tables.
"""

__version__ = "0.1.0"
