"""Jobs that write to a table store. Each can be interrupted at any point and safely rerun."""
