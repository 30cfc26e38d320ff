"""DataFrame-to-DataFrame operators over log events and vote sessions."""
