"""Jobs that deliver messages unchanged to archives, databases, columnar stores and other topics."""
