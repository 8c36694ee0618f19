"""Jobs that write to the warehouse: loads, repairs, star schema builds and report publishing."""
