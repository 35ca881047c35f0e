-- Once all figures have arrived, the live alerts are the weekly report's.
${brand_share_shift}
