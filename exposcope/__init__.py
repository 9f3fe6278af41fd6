"""exposcope: network-exposure analytics on Spark.

Reads port-scan reports, saved IP-reputation responses and attack-technique
objects in bulk; scores findings; and answers host, service, country, session
and history questions with DataFrame jobs that run unchanged from a laptop to
a cluster.
"""

__version__ = "0.1.0"
