"""DataFrame-to-DataFrame operators for cleaning, auditing and exploring invoice lines."""
