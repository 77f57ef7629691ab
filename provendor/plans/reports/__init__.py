"""Read-only reports. The ``sql`` folder contains an equivalent SQL query for each."""
