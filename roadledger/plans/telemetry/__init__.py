"""DataFrame transformations for app requests and GPS pings. ``roadledger.streaming`` runs them as streaming jobs.

Bad records do not fail the job. Each request or ping gets an ``outcome``: 'ok', 'invalid' when a required field is
missing, 'not_found' when a lookup has no match, or 'error' when the payload cannot be processed.
"""
