"""I/O for the request source, the lake, the message queue and the warehouse tables."""
