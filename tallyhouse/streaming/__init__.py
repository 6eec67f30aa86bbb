"""Tables maintained by Structured Streaming jobs.

Late data is always accepted, so there are no watermarks. Each job stores its checkpoint and tables under one
directory, and produces the same result regardless of batch boundaries, input order, restarts or redelivery.
"""
