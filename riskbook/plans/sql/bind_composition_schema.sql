SELECT seq, underlying, share, sharetype AS share_type, weight FROM composition
