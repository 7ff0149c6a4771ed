from stowline.cli import main

raise SystemExit(main())
