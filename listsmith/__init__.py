"""Campaign audience analytics on Spark.

DataFrame operators that build email-campaign audiences (who may be mailed, who is
held out and why, which treatment and offer each member gets), export the mailing
lists, and report on captures, orders and sales of past campaigns.
"""

__version__ = "0.1.0"
