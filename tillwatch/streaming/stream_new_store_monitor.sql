-- Once all lines have arrived, the live alerts are the weekly report's.
${new_store_monitor}
